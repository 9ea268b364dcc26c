"""Tests for connected components and co-occurrence counts."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from smeltery.operators.components import connected_components
from smeltery.operators.cooccurrence import pair_lift
from tests.support import to_multiset, create_df


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(1_000), 300)
    star = range(2_000, 2_100)
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    components = defaultdict(set)
    for row in connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    ).collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=len) == [{-1, -2}, set(star), set(chain)]
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize("items_per_tile", [3, 64])
def test_pair_lift_matches_brute_force(spark, items_per_tile):
    choice = random.Random(0).choice
    slots = [-64, -1, 0, 62, 63, 500]
    rows = [
        (choice([0, 0, 1, 2]), choice(slots), choice("abcdefghijkl"))
        for _ in range(200)
    ]
    baskets = defaultdict(set)
    for owner, slot, item in rows:
        baskets[owner, slot].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    df = create_df(spark, {"owner": "bigint", "slot": "int", "item": "string"}, rows)
    assert to_multiset(pair_lift(df, items_per_tile)) == to_multiset(
        [
            (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
            for (a, b), n in pair_counts.items()
        ]
    )
