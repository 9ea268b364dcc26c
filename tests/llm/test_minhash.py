from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from smeltery.llm import bucket_links
from smeltery.llm.bucket_links import SimilarSets
from smeltery.llm.minhash import MinMaxBands, drop_near_duplicates, near_duplicates
from smeltery.llm.steps import ScratchSpace
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_sentence,
    with_clashing_columns,
)
from tests.support import to_multiset


def least_linked(sets: list[set], threshold: Fraction) -> list[int]:
    component_ids = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if len(left & right) >= threshold * len(left | right):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return component_ids


def test_components_match_all_pairs_comparison(spark):
    chain = [generate_sentence("chain", 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *chain,
        *(
            replace_random_words(generate_sentence("crowd", 120), n, n % 6)
            for n in range(150)
        ),
        *(
            f"{generate_sentence('passage', 100)} {generate_sentence(n, 4 + n // 3)}"
            for n in range(120)
        ),
        generate_sentence("long", 60_000),
        replace_random_words(generate_sentence("long", 60_000), 1, 500),
        generate_sentence("long", 40_000),
    ]
    shingle_sets = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    results = collect_by_doc_id(near_duplicates(documents(spark, texts)))
    assert [results[n].n_shingles for n in sorted(results)] == [
        len(shingles) for shingles in shingle_sets
    ]
    assert [results[n].component_id for n in sorted(results)] == least_linked(
        shingle_sets, Fraction(4, 5)
    )
    assert (
        results[12].component_id == 0
    ), "the ends of a chain are linked only through its middle"


def test_finds_all_links_in_bucket_with_few_pivots_per_pass(spark):
    rng = np.random.default_rng(0)
    sets = [set(rng.choice(14, 10, replace=False).tolist()) for _ in range(30)]
    rows = list(enumerate(map(list, sets)))
    sets_df = spark.createDataFrame(rows, "node long, elements array<long>")
    single_bucket = sets_df.selectExpr(
        "0L AS bucket", "node", "10L AS size", "0L AS merit"
    )
    with patch.object(bucket_links, "_CROWD", 4), ScratchSpace() as scratch:
        components = SimilarSets(sets_df, Fraction(4, 5), scratch).least_linked(
            single_bucket
        )
        component_by_node = dict(components.collect())
    expected = least_linked(sets, Fraction(4, 5))
    assert [component_by_node.get(n, n) for n in range(30)] == expected
    assert 3 < len(set(expected)) < 27


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rows = [
        (5, "a b c d e"),
        (-1, "A B  c\nd"),
        (7, "a b c x y"),
        *[(8, "repeated row")] * 2,
        (9, "Repeated ROW"),
        (None, "a b c d e"),
        (10, None),
        (11, ""),
        (12, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert to_multiset(near_duplicates(docs, shingle_words=1)) == {
        (5, 5, -1, False): 1,
        (-1, 4, -1, True): 1,
        (7, 5, 7, True): 1,
        (8, 2, 8, True): 2,
        (9, 2, 8, False): 1,
        (None, 5, None, True): 1,
        (10, 0, 10, True): 1,
        (11, 0, 11, True): 1,
        (12, 0, 12, True): 1,
    }


def test_drop_near_duplicates_keeps_first_document_per_component_with_all_columns(
    spark, at_scale
):
    docs = with_clashing_columns(
        documents(spark, ["copy", "other", "COPY", (None, "copy")])
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("NOT doc_id <=> 2")
    )


@pytest.mark.parametrize("similarity", [0.2, 0.4])
def test_min_and_max_hash_collision_rates_match_jaccard_similarity(similarity):
    rng = np.random.default_rng(1)
    num_pairs = 300
    num_exclusive = int(50 * (1 - similarity))
    union = rng.integers(2**64, size=(num_pairs, 100), dtype=np.uint64)
    banding = MinMaxBands(similarity, 1e-6)
    offsets = np.arange(num_pairs) * (100 - num_exclusive)
    left_keys, right_keys = (
        banding.keys(hashes.ravel(), offsets)
        for hashes in (union[:, num_exclusive:], union[:, :-num_exclusive])
    )
    assert (left_keys == right_keys)[:, 0::2].mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert (left_keys == right_keys)[:, 1::2].mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert (left_keys == right_keys).any(axis=1).all()
