import random

import pytest

from smeltery.llm import decontamination
from smeltery.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_sentence,
    with_clashing_columns,
)
from tests.support import to_multiset


def benchmark(spark, rows):
    return with_clashing_columns(documents(spark, rows).toDF("item_id", "text"))


def hits_by_brute_force(
    text: str, items: list[str], window_size: int
) -> tuple[list[int], list[int]]:
    words = text.split()
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("gram_words", [1, 4, 7])
def test_finds_all_shared_ngrams_in_texts_with_many_ties(spark, gram_words):
    rng = random.Random(gram_words)
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(0, 180, 3)]
    items = [" ".join(rng.choices("abc", k=size)) for size in (4, 5, 6, 7, 8, 30, 60)]
    docs = documents(spark, texts)
    results = collect_by_doc_id(
        find_contamination(docs, benchmark(spark, items), 7, gram_words)
    )
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        hit_positions = [pos for start, end in row.spans for pos in range(start, end)]
        assert (hit_positions, row.item_ids) == hits_by_brute_force(text, items, 7)
        assert (row.n_words, row.n_hit) == (len(text.split()), len(hit_positions))


def test_common_phrase_does_not_cause_join_explosion(spark, at_any_scale, monkeypatch):
    phrase = "which of the following statements is true about the"
    items = [f"ask{n} {phrase} topic{n} today" for n in range(300)]
    texts = [f"so say{n} {phrase} thing{n} then" for n in range(300)]
    texts += [f"x {items[5]} y", f"ask6 {phrase} topic7", f"{phrase} topic8", phrase]
    join_outputs = []
    original_hits = decontamination._hits

    def spy_hits(seeds, benchmark_df):
        join_outputs.append(original_hits(seeds, benchmark_df))
        return join_outputs[-1]

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    results = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    for doc_id, text in enumerate(texts):
        hit_positions = [
            pos for start, end in results[doc_id].spans for pos in range(start, end)
        ]
        assert (hit_positions, results[doc_id].item_ids) == hits_by_brute_force(
            text, items, 10
        )
    assert 4 <= join_outputs[0].count() < 30


def test_handles_edge_case_rows_and_contamination_at_end_of_long_text(spark):
    leaked_text = "one two three four five six seven eight nine ten"
    rows = [
        (
            1,
            f"{generate_sentence(1, 400_000)} {leaked_text.upper().replace(' ', ', ')}!",
        ),
        (2, leaked_text.removesuffix(" ten")),
        *[(3, leaked_text)] * 2,
        (None, leaked_text),
        (None, "clean"),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items = benchmark(
        spark,
        [(9, leaked_text), (9, leaked_text), (None, leaked_text), (8, None), (7, "?")],
    )
    results = find_contamination(docs, items).collect()
    assert to_multiset([(*row[:3], *row.spans, *row.item_ids) for row in results]) == {
        (1, 400_010, 10, (400_000, 400_010), 9): 1,
        (2, 9, 0): 1,
        (3, 10, 10, (0, 10), 9): 2,
        (None, 10, 10, (0, 10), 9): 1,
        (None, 1, 0): 1,
        (4, 0, 0): 1,
        (5, 0, 0): 1,
    }
    clean_docs = docs.filter("text = 'clean' OR doc_id NOT IN (1, 3)")
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(clean_docs)


def test_empty_benchmark_produces_no_matches(spark):
    results = find_contamination(
        documents(spark, [generate_sentence(1)]), benchmark(spark, [])
    )
    assert results.collect() == [(0, 80, 0, [], [])]
