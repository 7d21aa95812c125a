"""Deterministic random numbers derived from keys, independent of how the data is partitioned."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from kerbstone.llm.batches import mix64

# The SplitMix64 increment.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class KeyedRandom:
    """Generate one sample per unsigned 64-bit key. Derive a separate ``stream`` for each use."""

    keys: np.ndarray

    def __getitem__(self, places: np.ndarray) -> KeyedRandom:
        return KeyedRandom(self.keys[places])

    def stream(self, *labels: int) -> KeyedRandom:
        """Derive a random stream independent of this one and of streams with other labels."""
        keys = self.keys
        for label in labels:
            keys = mix64(keys + np.uint64(_GOLDEN_GAMMA * (label + 1) % 2**64))
        return KeyedRandom(keys)

    def uniform(self) -> np.ndarray:
        """Sample uniformly from the open interval (0, 1)."""
        return ((mix64(self.keys) >> 12) + 0.5) * 2.0**-52

    def gamma(self, shapes: np.ndarray | float) -> np.ndarray:
        """Sample from a gamma distribution by rejection sampling.

        See Marsaglia and Tsang, "A simple method for generating gamma variables" (2000).
        """
        shapes = np.broadcast_to(shapes, self.keys.shape)
        # For shape < 1, sample with shape + 1 and correct by a factor of uniform ** (1 / shape).
        is_small = shapes < 1
        samples = np.ones(len(shapes))
        pending = np.arange(len(shapes))
        samples[is_small] = self[is_small].uniform() ** (1 / shapes[is_small])
        for attempt in itertools.count():
            rng = self[pending]
            u_radius, u_angle, u_accept = (
                rng.stream(3 * attempt + n).uniform() for n in range(3)
            )
            normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
            shifted_shape = shapes[pending] + is_small[pending] - 1 / 3
            cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-100) ** 3
            accepted = np.log(u_accept) < normal**2 / 2 + shifted_shape * (
                1 - cube + np.log(cube)
            )
            samples[pending[accepted]] *= (shifted_shape * cube)[accepted]
            pending = pending[~accepted]
            if not len(pending):
                return samples

    def binomial(self, trials: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """Sample from a binomial distribution.

        Creates one generator per key, so it is intended for up to a few thousand keys.
        """
        params = zip(self.keys.tolist(), trials.tolist(), probabilities.tolist())
        samples = [np.random.default_rng(key).binomial(n, p) for key, n, p in params]
        return np.array(samples, np.int64)
