import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smeltery.llm import queries, tokens
from smeltery.llm.packing import assemble_sequences, pack_pieces, plan_slots
from smeltery.llm.tokens import ID_TYPE, tokenize_documents, resolve_tokenizer_path
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connect_duckdb,
    documents,
    generate_sentence,
    with_clashing_columns,
)


def reference_packed_pieces(rows, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for start in range(0, len(token_ids), max_tokens):
            piece = token_ids[start : start + max_tokens]
            pieces.append(
                (doc_id, start // max_tokens, start, len(piece), piece.tobytes())
            )
    return pieces


def reference_best_fit(lengths, max_tokens: int) -> list[int]:
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= max_tokens]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(slots) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_reference_best_fit(histogram):
    slots = [
        (
            run.first_sequence + n // run.per_sequence,
            n % run.per_sequence * run.length,
            run,
        )
        for run in plan_slots(histogram, 24)
        for n in range(run.end_rank - run.first_rank)
    ]
    assert Counter(run.length for *_, run in slots) == histogram
    placements = (
        (sequence_id, run.first_offset + offset, run.length)
        for sequence_id, offset, run in slots
    )
    assert get_contiguous_fills(placements) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert len(plan_slots({n: 10**12 // n for n in range(1, 2049)}, 2048)) < 10_000


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_encoding(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(1, 20_000),
        *(generate_sentence(n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs_df = with_clashing_columns(documents(spark, rows))
    small_batches = support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    )
    with patch.object(tokens, "_REMEMBERED_WORDS", 90), small_batches:
        pieces_df = tokenize_documents(
            docs_df, resolve_tokenizer_path(name), max_tokens=7
        )
        assert support.to_multiset(pieces_df) == support.to_multiset(
            reference_packed_pieces(rows, name, 7)
        )


def test_packed_pieces_query_matches_reference_best_fit(spark, test_data):
    packed_rows = queries.packed_pieces(spark, str(test_data / "sf0.01")).collect()
    texts = (
        connect_duckdb(test_data / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = reference_packed_pieces(texts, queries.TOKENIZER, 2048)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    fills = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert fills == reference_best_fit([row.length for row in packed_rows], 2048)


def test_duplicate_pieces_get_distinct_slots_in_assembled_sequences(spark):
    docs_df = documents(spark, [*["cat"] * 200, *[(None, None)] * 3, *[(7, "cat")] * 2])
    pieces_df = tokenize_documents(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), max_tokens=5
    )
    extra_columns = {
        name: F.lit(-1) for name in ("rank", "row", "stripe", "sequence_id", "offset")
    }
    packed_df = pack_pieces(pieces_df.withColumns(extra_columns), max_tokens=5)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert len(rows) == 205 and {row.rank for row in rows} == {-1}
    assert (
        get_contiguous_fills((r.sequence_id, r.offset, r.length) for r in rows)
        == [4] * 98 + [5] * 3
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


@pytest.mark.parametrize("length", ["NULL", "0", "9"])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length")
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(pieces_df, max_tokens=8)
