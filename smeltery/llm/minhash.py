"""Near-duplicate detection by min-max hashing.

Each permutation of a document's shingles yields two signature values, its minimum and its maximum,
so a signature costs half the usual hash evaluations (Ji et al., "Min-max hash for Jaccard
similarity", ICDM 2013). Each value matches between two documents with a probability equal to their
Jaccard similarity. Minima and maxima go into separate LSH bands. The values within a band are then
independent, and the slight negative correlation between paired bands only reduces false negatives.

Documents that share a band are candidates, which :mod:`bucket_links` verifies on full shingle sets.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    LOWER_CASE,
    Words,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from smeltery.llm.bucket_links import SimilarSets
from smeltery.llm.corpus import filter_by_ids, select_texts, exclude_by_ids
from smeltery.llm.steps import ScratchSpace, written
from smeltery.operators.joins import lookup_join


class MinMaxBands:
    """LSH bands sized so a pair at ``similarity`` is missed with probability <= ``miss_rate``."""

    def __init__(self, similarity: float, miss_rate: float, seed: int = 0):
        # Use the longest bands for which such a pair still collides with probability >= 1/6.
        rows_per_band = max(n for n in range(1, 9) if n == 1 or similarity**n >= 1 / 6)
        num_bands = (
            math.log(miss_rate) / math.log1p(-(similarity**rows_per_band))
            if similarity < 1
            else 1
        )
        shape = (math.ceil(num_bands / 2), rows_per_band)
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        self._shifts = rng.integers(2**32, size=shape, dtype=np.uint32)
        self._weights = rng.integers(2**64, size=(*shape, 2), dtype=np.uint64) | 1

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each of the non-empty sets beginning at ``starts``."""
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.zeros((2 * len(self._factors), len(starts)), np.uint64)
        for band, row in np.ndindex(self._factors.shape):
            np.multiply(values, self._factors[band, row], out=permuted)
            permuted += self._shifts[band, row]
            for side, reducer in enumerate((np.minimum, np.maximum)):
                weight = self._weights[band, row, side]
                keys[2 * band + side] += reducer.reduceat(permuted, starts) * weight
        return keys.view(np.int64).T


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents into connected components of pairs at Jaccard ``similarity`` or above.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words. A shorter
    document forms a single shingle. Words are split on ASCII whitespace, with A-Z lowercased.

    Args:
        miss_rate: false negative rate for a pair exactly at the threshold. It drops quickly for
            more similar pairs. Every reported match is verified.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its component) and ``kept`` (whether it has that id). Null texts and texts without words
        never match. Rows with a null id never match either, and are kept. Duplicate rows are
        treated as one document and get the same result.
        Texts are not truncated, and an id must not map to two different texts.
        Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not (0 < similarity <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "shingle_words must be positive, and similarity and miss_rate fractions"
        )
    texts = select_texts(docs)
    threshold = Fraction(similarity).limit_denominator()
    with ScratchSpace() as scratch:
        banding = MinMaxBands(similarity, miss_rate)
        sketches = scratch.written(_compute_sketches(texts, shingle_words, banding))
        unique_sketches = scratch.written(_deduplicate_sets(sketches))
        bucket_members = scratch.written(_shared_buckets(unique_sketches))
        candidates = filter_by_ids(
            texts, bucket_members.selectExpr("node AS doc_id")
        ).distinct()
        candidate_sets = scratch.written(
            _compute_shingle_sets(candidates, shingle_words)
        )
        node_components = SimilarSets(candidate_sets, threshold, scratch).least_linked(
            bucket_members
        )

        set_components = unique_sketches.join(node_components, "node", "left").select(
            "set_key", "node", "least"
        )
        component_id = F.coalesce("least", "node", "doc_id")
        return written(
            lookup_join(
                sketches.drop("bands"), scratch.written(set_components), ["set_key"]
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest id in each :func:`near_duplicates` component."""
    return exclude_by_ids(
        docs, near_duplicates(docs, **options).filter("NOT kept"), F.col("doc_id")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = Words(texts, LOWER_CASE)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    shingles = words.gram_hashes(shingle_words)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: MinMaxBands
) -> DataFrame:
    """Compute each row's set ``size``, ``bands`` and ``set_key`` (null if it can never match)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            keys = banding.keys(shingles, offsets[:-1][sizes > 0])
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            is_unmatchable = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "set_key": pa.array(digests, pa.binary(), mask=is_unmatchable),
                    "bands": _to_list_array(
                        keys.ravel(), sizes_to_offsets((sizes > 0) * keys.shape[1])
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, size long, set_key binary, bands array<long>"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Collapse documents with identical shingle sets into one ``node`` with their minimum id."""
    return (
        sketches.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("node"),
            *(F.first(c).alias(c) for c in ("size", "bands"))
        )
    )


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain at least two nodes.

    A node's ``merit`` is the total size of the shared buckets it belongs to.
    """
    members = unique_sketches.select("node", "size", F.explode("bands").alias("bucket"))
    bucket_sizes = written(members.groupBy("bucket").count().filter("count > 1"))
    total_size = F.sum("count").over(Window.partitionBy("node"))
    return lookup_join(members, bucket_sizes, ["bucket"], "inner").select(
        *members.columns, total_size.alias("merit")
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sets = _to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch({"node": batch["doc_id"], "elements": sets})

    return texts.mapInArrow(shingle_partition, "node long, elements array<long>")


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
