"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

One n-gram model is trained on the target documents and one on the whole corpus. They use the same
vocabulary, order and smoothing, and the corpus counts are scaled to the target's token count, so a
difference in loss reflects the text rather than the models.

The vocabulary includes every word that occurs more than once, and no n-gram is pruned. Both grow
with the corpus, so they are keyed by 64-bit hashes and never collected on a single node.

Documents are partitioned into blocks, and n-grams into shards, both of bounded size. Each block
sends its partial n-gram counts to the shards, which return the corpus totals in the same order.
An n-gram is therefore shuffled once per block, regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    Words,
    sizes_to_offsets,
    build_translation_table,
    pack,
    split_batches,
    unpack,
)
from smeltery.llm.corpus import select_texts
from smeltery.llm.steps import written

_TRANSLATION_TABLE = build_translation_table('.,;:"()')
_SLICE_BYTES = 6 << 20
# No token has the id 0, so n-grams of different lengths get different keys.
_BOUNDARY, _UNKNOWN = _SPECIAL_IDS = 1, 2
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Counts are stored as (target, background) pairs.
_BLOCK_COUNT, _CORPUS_COUNT = np.uint32, np.int64


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior_weight: float = 1000.0,
    block_tokens: int = 750_000,
) -> DataFrame:
    """Compute each document's loss under both models, in bits per token, and their difference.

    Tokens are words, with A-Z lowercased and basic punctuation removed, plus an end-of-text token.
    Scoring is leave-one-out: a document's own counts are subtracted from the models first, so
    target documents have no advantage. Words that occur only once in the corpus (singletons) map
    to one unknown token, from which the models estimate the probability of an unseen word.

    Args:
        target: the ``doc_id`` values of the in-domain documents to compare against.
        prior_weight: smoothing weight of the next lower order, in observations of a context.
        block_tokens: approximate number of tokens a task holds at once. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``
        and ``score`` (target loss minus background loss). Lower scores are closer to the target.
        A null or empty text consists of just the end-of-text token. Duplicate rows are counted
        separately, rows with a null id are never in the target, and all scores are 0 if the target
        is empty. Texts are not truncated.
        Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs).withColumn(
        "home", F.hash(F.coalesce("doc_id", F.xxhash64("text")))
    )
    singletons, vocabulary_size, num_tokens = _count_words(texts)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, -(-num_tokens // block_tokens))
    num_shards = num_blocks * max(order - 1, 1)
    models = _Models(
        vocabulary_size + len(_SPECIAL_IDS), order, prior_weight, num_shards
    )

    # To avoid joins, route target ids and singletons to their documents' blocks as null-text rows.
    target_ids = target.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    grouped_by_block = (
        texts.unionByName(
            target_ids.withColumn("home", F.hash("doc_id")), allowMissingColumns=True
        )
        .unionByName(singletons, allowMissingColumns=True)
        .withColumn("block", F.pmod("home", F.lit(num_blocks)))
        .drop("home")
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    totals = (
        grouped_by_block.applyInArrow(
            lambda rows: models.count(rows),
            "block int, shard int, grams binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(_sum_ngram_counts, "block int, shard int, totals binary")
    )
    losses = grouped_by_block.cogroup(totals.groupBy("block")).applyInArrow(
        lambda rows, shard_totals: models.score(rows, shard_totals),
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double",
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _count_words(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the singleton words, the vocabulary size excluding them, and the total token count.

    Each singleton (``lone_word``) is paired with its text's block partitioning key (``home``).
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            words = Words(batch["text"], _TRANSLATION_TABLE)
            hashes = np.append(words.distinct_hashes().view(np.int64), _BOUNDARY)
            counts = np.append(np.bincount(words.codes), len(batch))
            block_keys = np.zeros(len(hashes), np.int32)
            block_keys[words.codes] = np.repeat(batch["home"].to_numpy(), words.counts)
            singleton_block_keys = pa.array(block_keys, mask=counts > 1)
            yield pa.record_batch(
                {"word": hashes, "count": counts, "home": singleton_block_keys}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word bigint, count bigint, home int"
    )
    totals = partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.min("home").alias("home")
    )
    is_word = F.col("word") != _BOUNDARY
    is_singleton = is_word & (F.col("count") == 1)
    counts = written(
        totals.select(
            F.when(is_singleton, F.col("word")).alias("lone_word"),
            F.when(is_singleton, F.col("home")).alias("home"),
            (is_word & ~is_singleton).alias("known"),
            "count",
        )
    )
    vocabulary_size, num_tokens = counts.agg(
        F.count_if("known"), F.sum("count")
    ).first()
    return counts.select("lone_word", "home").dropna(), vocabulary_size, num_tokens or 0


class _Block:
    """The concatenated token ids of a block's documents. An in-vocabulary word's id is its hash."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(rows["text"].is_valid())
        metadata = rows.filter(rows["text"].is_null())
        self.doc_ids = docs["doc_id"]
        words = Words(docs["text"].combine_chunks(), _TRANSLATION_TABLE)
        ids = words.distinct_hashes()
        is_singleton = pc.is_in(
            ids.view(np.int64), metadata["lone_word"].drop_null().combine_chunks()
        )
        ids[is_singleton.to_numpy(zero_copy_only=False)] = _UNKNOWN
        self.ids = np.insert(ids[words.codes], words.bounds[1:], _BOUNDARY)
        self.bounds = sizes_to_offsets(words.counts + 1)
        self.owners = np.repeat(np.arange(len(docs)), np.diff(self.bounds))
        is_target = pc.is_in(
            self.doc_ids, metadata["doc_id"].drop_null().combine_chunks()
        )
        self.in_target = is_target.to_numpy()[self.owners]


@dataclass(frozen=True)
class _Models:
    token_types: int
    order: int
    prior_weight: float
    shards: int

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("order must be at least 1")

    def count(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct n-grams and their counts, packed into one row per shard."""
        block = _Block(rows)
        ngrams, counts = [], []
        for distinct, codes in self._grams(block):
            ngrams.append(distinct)
            target_counts = np.bincount(codes[block.in_target], minlength=len(distinct))
            counts.append(
                np.column_stack([target_counts, np.bincount(codes)]).astype(
                    _BLOCK_COUNT
                )
            )
        ngrams = np.concatenate(ngrams)
        counts = np.concatenate(counts)
        shard_ids = self._shard_of(ngrams)
        shard_order = np.argsort(shard_ids, kind="stable")
        shards, sizes = np.unique(shard_ids, return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(shards)),
                "shard": shards.astype(np.int32),
                "grams": _pack_planes(
                    ngrams[shard_order, None], sizes_to_offsets(sizes)
                ),
                "counts": _pack_planes(counts[shard_order], sizes_to_offsets(sizes)),
            }
        )

    def score(self, rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
        """Compute a block's document losses from the aggregated output of :meth:`count`."""
        block = _Block(rows)
        first_idx = block.bounds[:-1]
        last_idx = block.bounds[1:] - 1
        sizes = np.diff(block.bounds)
        counts = self._counts_elsewhere(block, shard_totals)
        context_counts = next(counts)
        scale = context_counts[:, :1] / np.maximum(context_counts, 1)
        probs = np.full(context_counts.shape, 1 / self.token_types)
        for length, ngram_counts in enumerate(counts, start=1):
            probs *= self.prior_weight
            probs += scale * ngram_counts
            probs /= scale * context_counts + self.prior_weight
            if length == 1:
                doc_counts = ngram_counts[last_idx]
            # The context of an (n+1)-gram is the n-gram ending at the previous token.
            context_counts = np.roll(ngram_counts, 1, axis=0)
            context_counts[first_idx] = doc_counts
        losses = -np.add.reduceat(np.log2(probs), first_idx) / sizes[:, None]
        return pa.table(
            [block.doc_ids, sizes, *losses.T],
            names=["doc_id", "n_tokens", "target_loss", "background_loss"],
        )

    def _grams(self, block: _Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams and the index of the one ending at each token, from n = 0."""
        keys = np.zeros(len(block.ids), np.uint64)
        lagged_ids = block.ids
        yield keys[:1].copy(), np.zeros(len(keys), np.int32)
        for _ in range(self.order):
            keys = keys * _KEY_MULTIPLIER + lagged_ids
            distinct, codes = np.unique(keys, return_inverse=True)
            yield distinct, codes.astype(np.int32)
            lagged_ids = np.roll(lagged_ids, 1)
            lagged_ids[block.bounds[:-1]] = _BOUNDARY

    def _counts_elsewhere(
        self, block: _Block, shard_totals: pa.Table
    ) -> Iterator[np.ndarray]:
        """Yield leave-one-document-out counts of the n-gram ending at each token, from n = 0."""
        ngrams = list(self._grams(block))
        shard_ids = self._shard_of(np.concatenate([distinct for distinct, _ in ngrams]))
        totals = np.empty((len(shard_ids), 2), _CORPUS_COUNT)
        unpacked, _ = _unpack_planes(
            shard_totals.sort_by("shard")["totals"], _CORPUS_COUNT, width=2
        )
        totals[np.argsort(shard_ids, kind="stable")] = unpacked
        for distinct, codes in ngrams:
            doc_ngram_keys = block.owners * len(distinct) + codes
            _, inverse, term_freqs = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts = totals[codes]
            totals = totals[len(distinct) :]
            counts[:, 0] -= term_freqs[inverse] * block.in_target
            counts[:, 1] -= term_freqs[inverse]
            yield counts

    def _shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Range-partition keys into shards, so each shard's sorted keys share leading bytes."""
        shard_ids = ((ngrams >> 32) * self.shards) >> 32
        return shard_ids.astype(np.min_scalar_type(self.shards))


def _sum_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return, for each block, the corpus totals of the n-grams it sent to this shard."""
    ngrams, offsets = _unpack_planes(requests["grams"], np.uint64, width=1)
    counts, _ = _unpack_planes(requests["counts"], _BLOCK_COUNT, width=2)
    _, codes = np.unique(ngrams.ravel(), return_inverse=True)
    totals = np.column_stack([np.bincount(codes, weights) for weights in counts.T])
    packed_totals = _pack_planes(totals.astype(_CORPUS_COUNT)[codes], offsets)
    return requests.select(["block", "shard"]).append_column("totals", packed_totals)


def _pack_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack matrix rows ``offsets[i]:offsets[i + 1]`` into element ``i`` of a binary column.

    Data is stored as byte planes: the first byte of every row, then the second, and so on.
    High-order bytes therefore form long runs, which shuffle compression almost eliminates.
    """
    byte_matrix = np.ascontiguousarray(values).view(np.uint8)
    planes = np.empty(byte_matrix.size, np.uint8)
    row_size = byte_matrix.shape[1]
    for start, end in pairwise(offsets.tolist()):
        planes[start * row_size : end * row_size].reshape(row_size, -1)[:] = (
            byte_matrix[start:end].T
        )
    return pack(planes, offsets * row_size)


def _unpack_planes(
    column: pa.ChunkedArray, dtype, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`_pack_planes`, returning the ``width``-column matrix and its row offsets."""
    planes, byte_offsets = unpack(column, np.uint8)
    row_size = width * np.dtype(dtype).itemsize
    byte_matrix = np.empty((len(planes) // row_size, row_size), np.uint8)
    offsets = byte_offsets // row_size
    for start, end in pairwise(offsets.tolist()):
        byte_matrix[start:end] = (
            planes[start * row_size : end * row_size].reshape(row_size, -1).T
        )
    return byte_matrix.view(dtype), offsets
