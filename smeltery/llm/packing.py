"""Best-fit bin packing of pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The plan size depends only on the
sequence length, not on the corpus size. Each piece is then assigned a slot by its rank among
pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.steps import written

_STRIPES_PER_PARTITION = 8


class Slots(NamedTuple):
    """Slot assignment for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], max_tokens: int) -> list[Slots]:
    """Build a best-fit decreasing plan for ``histogram[length]`` pieces of each length.

    Sequences with identical layouts are tracked as one range. Each length splits off at most two
    ranges, and filling a range more than halves its free space, so the plan has
    O(max_tokens * log(max_tokens)) entries.
    """
    plan: list[Slots] = []
    open_ranges: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            remaining = num_pieces - rank
            best_fit_idx = bisect_left(open_ranges, (length,))
            if best_fit_idx < len(open_ranges):
                free, start, count = open_ranges.pop(best_fit_idx)
            else:
                free = max_tokens
                start = num_sequences
                count = -(-remaining // (max_tokens // length))
                num_sequences += count
            per_sequence = min(free // length, remaining)
            filled = min(count, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + filled * per_sequence,
                    start,
                    per_sequence,
                    max_tokens - free,
                )
            )
            rank += filled * per_sequence
            insort(open_ranges, (free - per_sequence * length, start, filled))
            if filled < count:
                insort(open_ranges, (free, start + filled, count - filled))
    return plan


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Args:
        pieces: rows with ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
            but an existing ``sequence_id`` or ``offset`` is overwritten. Ties in length are broken
            by id, duplicate rows each get their own slot, and empty input produces empty output.

    Raises:
        ValueError: if a length is null, not positive or greater than ``max_tokens``.
    """
    materialized = written(pieces.drop("sequence_id", "offset"))
    length = F.when(
        F.col("length").between(1, max_tokens), F.col("length").cast("bigint")
    )
    histogram = dict(materialized.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )

    slots = pa.Table.from_pylist(
        [entry._asdict() for entry in plan_slots(histogram, max_tokens)],
        pa.schema(dict.fromkeys(Slots._fields, pa.int64())),
    )
    rows = materialized.select(length.alias("length"), F.struct("*").alias("row"))
    return (
        _rank_within_length(rows, histogram)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect ``segments`` for an attention mask."""
    segment = F.struct("offset", "length", "doc_id", "piece")
    parts = F.sort_array(F.collect_list(F.struct(segment.alias("segment"), "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id", ids.alias("ids"), F.col("parts.segment").alias("segments")
        )
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among rows of the same length.

    To avoid skew, frequent lengths (especially the maximum) are salted into stripes that are ranked
    separately. The stripe count is at most the number of lengths plus a few per shuffle partition.
    """
    spark = df.sparkSession
    target_stripes = _STRIPES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    total = sum(histogram.values())
    stripes = pa.table(
        [
            list(histogram),
            [-(-count * target_stripes // total) for count in histogram.values()],
        ],
        schema=pa.schema({"length": pa.int64(), "stripes": pa.int64()}),
    )
    salted = df.join(F.broadcast(spark.createDataFrame(stripes)), "length").withColumn(
        "stripe", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "stripes")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    stripe_offsets = (
        salted.groupBy("length", "stripe").count().withColumn("earlier", rank_offset)
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece"
    )
    return salted.join(F.broadcast(stripe_offsets), ["length", "stripe"]).select(
        "length",
        "row",
        (F.col("earlier") + F.row_number().over(stripe_window) - 1).alias("rank"),
    )
