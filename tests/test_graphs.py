"""Tests for connected components and proximity clustering against brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest

from kerbstone.operators.components import connected_components
from tests.comparing import rows
from tests.made_up import frame

EVENT_SCHEMA = "id BIGINT, day INT, t INT, x DOUBLE, y DOUBLE"


def brute_force_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_components_of_chains_stars_and_cycles_across_batches(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(1, 200)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    nodes_by_component = defaultdict(set)
    assignments = rows(
        connected_components(frame(spark, "a BIGINT, b BIGINT", *edges), 40)
    )
    for node, component in assignments:
        nodes_by_component[component].add(node)
    expected = brute_force_components(itertools.chain(*edges), edges)
    assert len(assignments) == len(expected)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())


def linked(left, right):
    if None in left or None in right or left[0] != right[0]:
        return False
    return abs(left[1] - right[1]) <= 10 and math.dist(left[2:], right[2:]) <= 100


def make_random_events():
    rng = random.Random(1)
    return [
        (
            rng.randrange(3),
            rng.randrange(130),
            rng.uniform(300, 1300),
            rng.uniform(300, 1300),
        )
        for _ in range(900)
    ]


def make_boundary_events():
    at_thresholds = [(0, 0, 500.0, 500.0), (0, 10, 560.0, 580.0), (0, 21, 560.0, 580.0)]
    just_outside_radius = [(1, 0, 1.0, 1.0), (1, 0, 101.000001, 1.0)]
    extreme_coordinates = [
        (2, 0, 1e300, 1.0),
        (2, 0, 1e300, 99.0),
        (2, 0, math.nextafter(1e300, 0), 1.0),
    ]
    with_nulls = [
        (None, 0, 1.0, 1.0),
        (None, 0, 1.0, 1.0),
        (1, None, 1.0, 1.0),
        (1, 0, None, 1.0),
    ]
    # Two dense diagonal lines 100.4 metres apart, whose bounding boxes are much closer than that.
    lines = [
        (day, 0, 128.0 + step + offset, 191.0 - step + offset)
        for day, offset, step in itertools.product((3, 4), (0, 71), range(60))
    ]
    bridge = [(4, 0, 158.5, 161.5)]
    return (
        at_thresholds
        + just_outside_radius
        + extreme_coordinates
        + with_nulls
        + lines
        + bridge
    )
