"""Conditional distributions for Gibbs sampling of Chinese restaurant process seatings.

In a Pitman-Yor restaurant with discount d and strength s, customers eating the same dish share
tables. Predictions depend on the seating only through each dish's customer count c and table count
t (Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006), so only those
counts are stored. The total weight of all seatings with given counts is

    s (s + d) ... (s + d (T - 1))  *  product over dishes of  S(c, t) parent(dish)^t,

where T is the total table count and S is the generalized Stirling number. The first factor couples
the dishes. It is the T-th moment of an auxiliary gamma variable, called the restaurant's *opening
rate* here. Given that rate and the parent distribution, the dishes are conditionally independent
and are resampled together.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

from kerbstone.llm.draws import KeyedRandom

MAX_TABULATED_CUSTOMERS = 256

_MAX_WEIGHTS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters for the restaurants at one level of the hierarchy.

    Dishes with up to ``tabulated`` customers are sampled using a lookup table of Stirling numbers,
    whose size is quadratic in ``tabulated``. Larger dishes use a saddle-point approximation.
    """

    discount: float
    strength: float
    tabulated: int = MAX_TABULATED_CUSTOMERS

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability of joining an existing table serving each dish."""
        return customers - self.discount * tables

    def parent_mass(self, total_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalized probability of opening a table and backing off to the parent."""
        return self.strength + self.discount * total_tables

    def opening_rates(
        self, total_tables: np.ndarray | int, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample each restaurant's opening rate, given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def dish_weights(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        inherited_mass: float,
        rng: KeyedRandom,
    ) -> np.ndarray:
        """Sample a restaurant's distribution over dishes, scaled by strength plus customer count.

        The mass each dish inherits from the parent is drawn from a moment-matched gamma.
        """
        scale = 1 - self.discount
        own_weights = rng.stream(0).gamma(self.own_mass(customers, tables))
        return own_weights + scale * rng.stream(1).gamma(inherited_mass / scale)

    def seat(
        self, customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample each dish's table count t in proportion to S(customers, t) rate^t."""
        tables = np.minimum(customers, 1).astype(np.int64)
        rates = np.maximum(rates, 1e-300)
        stirling = log_stirling(self.discount, self.tabulated)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= self.tabulated))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
        ]
        sizes, starts = np.unique(customers[exact_idx], return_index=True)
        for size, group in zip(sizes, np.split(exact_idx, starts[1:])):
            table_counts = np.arange(1, size + 1)[:, np.newaxis]
            for chunk in np.array_split(
                group, 1 + len(group) * int(size) // _MAX_WEIGHTS_PER_CHUNK
            ):
                log_weights = stirling[size, table_counts] + table_counts * np.log(
                    rates[chunk]
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[chunk] += (
                    cum_weights < rng[chunk].uniform() * cum_weights[-1]
                ).sum(axis=0)
        approx_idx = np.flatnonzero(customers > self.tabulated)
        tables[approx_idx] += self._further_tables(
            customers[approx_idx] - 1, rates[approx_idx], rng[approx_idx]
        )
        return tables

    def _further_tables(
        self, extra_customers: np.ndarray, rates: np.ndarray, rng: KeyedRandom
    ) -> np.ndarray:
        """Sample the number of tables opened after the first, for dishes with many customers.

        The table count is Poisson, and table sizes have generating function 1 - (1 - z)^d.
        Bisection finds the z at which the expected customer count equals the observed one.
        Conditioning on that count gives the mean and variance of a binomial approximation.
        """
        d = self.discount
        low = np.full(len(extra_customers), -60.0)
        high = np.zeros(len(extra_customers))
        for _ in range(50):
            mid = (low + high) / 2
            one_minus_z, z = np.exp(mid), -np.expm1(mid)
            new_table_customers = rates * z * one_minus_z ** (d - 1)
            exceeds_target = (
                1 - d
            ) * z / one_minus_z + new_table_customers > extra_customers
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        mean = rates / d * -np.expm1(d * mid)
        explained_var = new_table_customers**2 / (
            (1 - d) * z / one_minus_z**2
            + new_table_customers * (1 + (1 - d) * z / one_minus_z)
        )
        trials = np.maximum(
            np.rint(mean / np.maximum(explained_var / mean, 1e-4)), np.ceil(mean)
        )
        return np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
        )


@functools.cache
def log_stirling(discount: float, most: int = MAX_TABULATED_CUSTOMERS) -> np.ndarray:
    """Tabulate log S(c, t), where S is the total weight of seating c customers at t tables."""
    log_weights = np.full((most + 1, most + 1), -np.inf)
    log_weights[1, 1] = 0
    for customers in range(1, most):
        tables = np.arange(1, customers + 1)
        log_join_weights = log_weights[customers, tables] + np.log(
            customers - discount * tables
        )
        log_weights[customers + 1, tables] = np.logaddexp(
            log_join_weights, log_weights[customers, tables - 1]
        )
        log_weights[customers + 1, customers + 1] = 0
    return log_weights
