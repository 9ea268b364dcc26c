import math
import random
from collections import Counter

import numpy as np
import pytest

from smeltery.llm.corpus import read_table
from smeltery.llm.lm_scoring import score_documents
from tests.llm.support import collect_by_doc_id, documents, with_clashing_columns
from tests.support import get_executed_plan

END, UNKNOWN = "<end>", "<unknown>"


def losses_by_brute_force(
    rows, target_ids: set, order: int, prior: float
) -> list[tuple]:
    """Compute leave-one-out losses by refitting the target and background models per document."""
    word_counts = Counter(word for _, text in rows for word in (text or "").split())
    vocab_size = sum(count > 1 for count in word_counts.values()) + 2

    def extract_ngrams(text):
        words = [
            word if word_counts[word] > 1 else UNKNOWN for word in (text or "").split()
        ]
        padded = [END] * (order - 1) + words + [END]
        return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]

    def compute_loss(doc_ngrams, train_ngrams, scale):
        ngram_counts = Counter(
            ngram[start:] for ngram in train_ngrams for start in range(order)
        )
        context_counts = Counter(
            ngram[start:-1] for ngram in train_ngrams for start in range(order)
        )
        bits = 0.0
        for ngram in doc_ngrams:
            probability = 1 / vocab_size
            for start in reversed(range(order)):
                probability = scale * ngram_counts[ngram[start:]] + prior * probability
                probability /= scale * context_counts[ngram[start:-1]] + prior
            bits -= math.log2(probability)
        return bits / len(doc_ngrams)

    ngrams_per_doc = [(doc_id, extract_ngrams(text)) for doc_id, text in rows]
    results = []
    for i, (doc_id, doc_ngrams) in enumerate(ngrams_per_doc):
        train_docs = ngrams_per_doc[:i] + ngrams_per_doc[i + 1 :]
        background = [ngram for _, ngrams in train_docs for ngram in ngrams]
        target = [
            ngram
            for train_id, ngrams in train_docs
            if train_id in target_ids
            for ngram in ngrams
        ]
        size_ratio = len(target) / len(background)
        results.append(
            (
                doc_id or 0,
                len(doc_ngrams),
                compute_loss(doc_ngrams, target, 1),
                compute_loss(doc_ngrams, background, size_ratio),
            )
        )
    return sorted(results)


@pytest.mark.parametrize(("order", "block_tokens"), [(1, 10**6), (2, 500), (3, 2000)])
def test_losses_match_brute_force_reference(spark, order, block_tokens):
    rng = random.Random(order)
    rows = [(n, " ".join(rng.choices("abcdé"[n % 2 :], k=3 * n))) for n in range(1, 20)]
    rows += [
        (20, None),
        (21, ""),
        (22, "once only a"),
        (None, "a b"),
        *[(2, "c c c")] * 2,
    ]
    rows.append((23, "a b c " * 5000))
    target_ids = [2, 2, 4, 6, 8, 20, 99, None]
    scored = score_documents(
        with_clashing_columns(documents(spark, rows)),
        with_clashing_columns(
            documents(spark, [(doc_id, "") for doc_id in target_ids])
        ),
        order=order,
        prior_weight=3,
        block_tokens=block_tokens,
    ).collect()
    expected = losses_by_brute_force(rows, {*target_ids} - {None}, order, prior=3)
    assert np.allclose(
        sorted((row.doc_id or 0, *row[1:4]) for row in scored), expected, atol=1e-5
    )
    assert all(row.score == row.target_loss - row.background_loss for row in scored)


def test_word_seen_twice_stays_in_vocabulary_in_large_corpus(spark):
    docs = documents(spark, ["rare", "rare", "lone", *["a " * 100_000] * 21])
    scored = collect_by_doc_id(
        score_documents(docs, documents(spark, [(0, "")]), prior_weight=3)
    )
    assert sum(row.n_tokens for row in scored.values()) > 2_000_000
    # The vocabulary has four tokens; the target contains "rare" and the end token once each.
    seen_prob = (1 + 3 / 4) / (2 + 3)
    unseen_prob = (3 / 4) / (2 + 3)
    assert scored[1].target_loss == pytest.approx(
        -math.log2((1 + 3 * seen_prob) / (1 + 3))
    )
    assert scored[2].target_loss == pytest.approx(
        -math.log2(3 * unseen_prob / (1 + 3) * seen_prob) / 2
    )


@pytest.mark.parametrize("order", [2, 9])
def test_only_words_seen_once_across_all_blocks_are_out_of_vocabulary(spark, order):
    rng = random.Random(order)
    words = [f"w{i}" for i in range(600)]
    doc_ids = [*range(1, 21), 2, 2, *[None] * 8]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=20 + n)))
        for n, doc_id in enumerate(doc_ids)
    ]
    target_docs = documents(spark, [(doc_id, "") for doc_id in (2, 4, 6)])
    scored = score_documents(
        documents(spark, rows),
        target_docs,
        order=order,
        prior_weight=3,
        block_tokens=50,
    ).collect()
    expected = losses_by_brute_force(rows, {2, 4, 6}, order, prior=3)
    assert np.allclose(
        sorted((row.doc_id or 0, *row[1:4]) for row in scored), expected, atol=1e-5
    )


def test_scores_are_zero_for_empty_target(spark):
    scored = score_documents(
        documents(spark, ["a b a", "B, b.", None]), documents(spark, [])
    )
    assert [row.score for row in scored.collect()] == [0, 0, 0]
    assert "ReusedExchange" in get_executed_plan(
        scored
    ), "the tokens are shuffled only once"
