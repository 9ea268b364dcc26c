"""Detect benchmark contamination in training documents using winnowing fingerprints.

Each window of words is represented by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Identical windows select the same k-gram, so a document and a benchmark
item that share a window are guaranteed to share a fingerprint within it. Joining on fingerprints
produces candidates, which are extended word by word in both directions. A candidate is accepted
only if it covers a full window, so hash collisions cannot cause false positives.

The corpus is read once and its full text is never shuffled: a Bloom filter of the benchmark's
fingerprints discards nearly all non-matching ones before the join. The benchmark can be any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import ALPHANUMERIC, Words, concat_ranges, split_batches
from smeltery.llm.corpus import select_texts, exclude_by_ids
from smeltery.llm.expressions import let
from smeltery.llm.steps import written
from smeltery.operators.joins import lookup_join

# Each fingerprint represents windows of ``window`` words. ``before`` holds the words preceding
# ``position`` and ``onward`` the words starting at it, limited to what such a window can cover.
_FINGERPRINTS = (
    "doc_id bigint, n_words bigint, fingerprints array<struct<fingerprint bigint, window bigint, "
    "position bigint, before array<string>, onward array<string>>>"
)
_FILTER_SHIFTS = (0, 6, 12, 18)
_MAX_FILTER_CELLS = 1 << 21
_STOCK_PHRASE_ITEMS = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find the words in ``docs`` covered by a window that also occurs in a benchmark item.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text``. An item shorter than ``window_words``
            is treated as a single window, and an item with no words matches nothing. Items with
            a null id are omitted from ``item_ids``.
        gram_words: k-gram size. Affects performance only, not the result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (zero-based,
        end-exclusive ranges of matched words) and sorted, distinct ``item_ids``. Null or empty
        text has no words. Duplicate rows and null ids are preserved, and texts are searched in
        full. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be from 1 to window_words")
    item_fingerprints = written(_item_fingerprints(benchmark, window_words, gram_words))
    fingerprinted_docs = written(
        _document_fingerprints(docs, item_fingerprints, gram_words).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    doc_fingerprints = fingerprinted_docs.select("row", F.inline("fingerprints"))
    left_len = _common_prefix_length(F.reverse("before"), F.reverse("item_before"))
    right_len = _common_prefix_length(F.col("onward"), F.col("item_onward"))
    matches_df = (
        _hits(doc_fingerprints, item_fingerprints)
        .withColumns(
            {
                "start": F.col("position") - left_len,
                "end": F.col("position") + right_len,
            }
        )
        .filter(F.col("end") - F.col("start") >= F.col("window"))
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("matches"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    covered = F.transform(
        "matches", lambda match: F.sequence(match["start"], match["end"] - 1)
    )
    hit_words = F.coalesce(
        F.sort_array(F.array_distinct(F.flatten(covered))), F.array()
    )
    return (
        fingerprinted_docs.join(matches_df, "row", "left")
        .withColumn("hit_words", hit_words)
        .select(
            "doc_id",
            "n_words",
            F.size("hit_words").cast("bigint").alias("n_hit"),
            let(F.col("hit_words"), _positions_to_ranges).alias("spans"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which :func:`find_contamination` matches at least one word."""
    # Fall back to a text hash for null ids so that those rows are also dropped if contaminated.
    doc_id = F.coalesce("doc_id", F.xxhash64("text"))
    report = find_contamination(
        docs.select(doc_id.alias("doc_id"), "text"), benchmark, **options
    )
    return exclude_by_ids(docs, report.filter("n_hit > 0"), doc_id)


def winnow(grams: np.ndarray, starts: np.ndarray, choices: int) -> np.ndarray:
    """Return the distinct indices of the leftmost minimum hash in each window.

    Windows begin at ``starts`` and contain ``choices`` hashes each.
    """
    n_windows = max(len(grams) - choices + 1, 0)
    min_hashes = grams[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, choices):
        candidates = grams[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates < min_hashes) * np.int32(offset)
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    selected = starts + min_offsets[starts]
    return selected[np.diff(selected, prepend=-1) != 0]


def _hits(seeds: DataFrame, tests: DataFrame) -> DataFrame:
    """Join document fingerprints (``seeds``) with benchmark item fingerprints (``tests``).

    A common phrase ("which of the following is true") is a hot key that would pair every document
    containing it with every item containing it. Hot keys are therefore split into one subkey
    (``lane``) per enclosing window. Candidates that extend to a full window share a subkey, so no
    matches are lost.
    """
    join_keys = ["fingerprint", "window"]
    hot_keys = (
        tests.groupBy(*join_keys).count().filter(F.col("count") > _STOCK_PHRASE_ITEMS)
    )
    if hot_keys.isEmpty():
        return lookup_join(seeds, tests, join_keys, "inner")
    hot_keys = written(hot_keys.select(*join_keys, F.lit(True).alias("is_stock")))

    def add_subkeys(df: DataFrame, before_col: str, onward_col: str) -> DataFrame:
        words = F.concat(before_col, onward_col)

        def hash_window(start: Column) -> Column:
            return F.xxhash64(
                F.size(before_col) - start, F.slice(words, start, F.col("window"))
            )

        starts = F.sequence(F.lit(1), F.size(words) - F.col("window") + 1)
        subkeys = F.when(F.col("is_stock"), F.transform(starts, hash_window)).otherwise(
            F.array(F.lit(0))
        )
        return lookup_join(df, hot_keys, join_keys).select(
            *df.columns, F.explode(subkeys).alias("lane")
        )

    items = written(add_subkeys(tests, "item_before", "item_onward"))
    return lookup_join(
        add_subkeys(seeds, "before", "onward"), items, [*join_keys, "lane"], "inner"
    )


def _item_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            window_sizes = np.minimum(
                Words(batch["text"], ALPHANUMERIC).counts, window_words
            )
            for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
                yield _fingerprint(
                    batch.filter(window_sizes == window_size), [window_size], gram_words
                )

    items = select_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    return (
        items.mapInArrow(fingerprint_batches, _FINGERPRINTS)
        .select(F.col("doc_id").alias("item_id"), F.inline("fingerprints"))
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .drop("position")
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, tests: DataFrame, gram_words: int
) -> DataFrame:
    counts_by_window = dict(tests.groupBy("window").count().collect())
    window_sizes = sorted(counts_by_window) or [gram_words]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(tests, sum(counts_by_window.values()))
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _fingerprint(batch, window_sizes, gram_words, bloom.value)

    return select_texts(docs).mapInArrow(fingerprint_batches, _FINGERPRINTS)


def _fingerprint(
    batch: pa.RecordBatch,
    window_sizes: list[int],
    gram_words: int,
    bloom: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Compute each text's fingerprints for every window size, filtered by ``bloom`` if given."""
    words = Words(batch["text"], ALPHANUMERIC)
    indices, entries = [], []
    for window_size in window_sizes:
        gram_size = min(gram_words, window_size)
        grams = words.gram_hashes(gram_size)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        selected = winnow(grams, starts, window_size - gram_size + 1)
        if bloom is not None:
            selected = selected[_might_contain(bloom, grams[selected])]
        row_indices = np.searchsorted(words.bounds, selected, side="right") - 1
        positions = selected - words.bounds[row_indices]
        n_before = np.minimum(positions, window_size - gram_size)
        fields = {
            "fingerprint": grams[selected].view(np.int64),
            "window": np.full(len(selected), window_size),
            "position": positions,
            "before": words.spelled(selected - n_before, n_before),
            "onward": words.spelled(
                selected, np.minimum(words.counts[row_indices] - positions, window_size)
            ),
        }
        indices.append(selected)
        entries.append(pa.record_batch(fields).to_struct_array())

    all_indices = np.concatenate(indices)
    order = np.argsort(all_indices, kind="stable")
    offsets = pa.array(np.searchsorted(all_indices[order], words.bounds), pa.int32())
    fingerprints = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(entries).take(order)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "fingerprints": fingerprints,
        }
    )


def _build_bloom_filter(tests: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter of up to 16 MiB, using one 64-bit block per fingerprint."""
    blocks = np.zeros(min(4 * count + 1, _MAX_FILTER_CELLS), np.uint64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    block_index = F.shiftrightunsigned("fingerprint", 24) % len(blocks)
    masks = (
        tests.groupBy(block_index.alias("cell"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    blocks[masks["cell"].to_numpy()] = masks["bits"].to_numpy().view(np.uint64)
    return blocks


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    blocks = bloom[(fingerprints >> 24) % len(bloom)]
    return np.all(
        [(blocks >> ((fingerprints >> shift) & 63)) & 1 for shift in _FILTER_SHIFTS],
        axis=0,
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous, end-exclusive ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)
