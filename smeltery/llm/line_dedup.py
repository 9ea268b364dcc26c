"""Line deduplication backed by an LSM-style index of line hashes.

A line's key is its text with surrounding whitespace trimmed and A-Z lowercased. A key that appears
in enough documents is boilerplate. The corpus is ingested in batches, and each batch writes one
sorted *run*: a Parquet table of 128-bit key hashes and document counts, bucketed and sorted by
hash. Joins against a run are sort-merge joins that shuffle only the batch. Runs at one level are
compacted into a single run at the next, so the run count is logarithmic in the number of batches.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.expressions import NON_WHITESPACE, ascii_lower, let
from smeltery.operators.skew import ensure_parallelism
from smeltery.storage.folders import Folder, WorkFolder
from smeltery.storage.scratch import materialize, create_scratch_folder

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEY = ["id_hash", "text_hash"]
_HOT_LINE_SAMPLE_FRACTION = 0.05
_HOT_PER_BUCKET = 8


class Run(NamedTuple):
    """Metadata for a sorted run holding the counts for batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return "level{}-batches{}-{}-buckets{}".format(*self)

    def replaces(self, other: "Run") -> bool:
        return self.level > other.level and self.first <= other.first <= self.last


class LineIndex:
    """Index of per-line document counts, persisted in ``folder`` across Spark applications.

    Each run is committed with a single rename, so an interrupted writer leaves the index
    consistent. Concurrent writers are not supported. Do not reopen a folder with a higher
    ``min_documents``, because counting stops once a line reaches the threshold.

    Args:
        min_documents: minimum number of documents a key must appear in to be boilerplate.
        fanout: number of runs at the same level that are compacted into one.
        buckets: number of files per new run; defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1 and fanout at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._is_boilerplate = F.col("documents") >= min_documents
        self._fanout = fanout
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, docs: DataFrame, batch: int) -> None:
        """Index the lines in ``docs``. Batches start at 0; already indexed ones are skipped."""
        self._add(_line_hashes(docs), batch)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove known boilerplate from ``docs``. The output schema matches :func:`dedup_lines`."""
        return _build_report(self._clean(docs, _line_hashes(docs)))

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        stored = self._stored()
        active = (
            run for run in stored if not any(other.replaces(run) for other in stored)
        )
        return sorted(active, key=lambda run: run.first)

    def superseded(self) -> list[str]:
        """Return URIs of runs replaced by compaction, safe to delete once no job reads them."""
        return sorted(
            (self._folder / run.name).uri for run in {*self._stored()} - {*self.runs()}
        )

    def _add(self, hashes: DataFrame, batch: int) -> None:
        runs = self.runs()
        next_batch = runs[-1].last + 1 if runs else 0
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} has to be added before batch {batch}")
        if batch == next_batch:
            counts = _count_documents(hashes)
            for run in runs:
                boilerplate = self._read(run).filter(self._is_boilerplate)
                counts = counts.join(
                    boilerplate.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(counts, Run(0, batch, batch, self._buckets))
        self._compact()

    def _compact(self) -> None:
        while True:
            latest = self.runs()[-self._fanout :]
            if len(latest) < self._fanout or latest[0].level != latest[-1].level:
                return
            merged = Run(
                latest[0].level + 1, latest[0].first, latest[-1].last, self._buckets
            )
            self._write(self._totals(latest), merged)

    def _clean(self, docs: DataFrame, hashes: DataFrame) -> DataFrame:
        """Return each input ``row`` as a struct, with ``n_lines`` and its ``kept`` lines array."""
        lines = hashes.select(
            *_DOCUMENT_KEY, F.posexplode("lines").alias("place", "line")
        )
        # Blank lines are always kept. Salt their null hashes so they don't skew one partition.
        salted_hash = F.md5(F.concat_ws("\n", *_DOCUMENT_KEY, "place"))
        lines = lines.select(
            *_DOCUMENT_KEY, "place", *_split_hash(F.coalesce("line", salted_hash))
        )
        if runs := self.runs():
            boilerplate = self._totals(runs).filter(self._is_boilerplate)
            # Drop hot keys with a broadcast anti join before the shuffle to avoid skew. A sample
            # is enough to identify them, since the sort-merge join removes any that it misses.
            sample_counts = _count_documents(
                hashes.sample(_HOT_LINE_SAMPLE_FRACTION, seed=0)
            )
            top_keys = sample_counts.orderBy(F.desc("documents")).limit(
                _HOT_PER_BUCKET * self._buckets
            )
            hot_keys = boilerplate.join(
                F.broadcast(top_keys), _HASH_COLUMNS, "left_semi"
            )
            lines = lines.join(F.broadcast(hot_keys), _HASH_COLUMNS, "left_anti")
            lines = lines.join(boilerplate.hint("merge"), _HASH_COLUMNS, "left_anti")
        retained_df = lines.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set("place").alias("places")
        )

        positions = F.sort_array(F.coalesce("places", F.array()))
        all_lines = _lines(F.col("row.text"))
        return (
            docs.select(*_document_key_columns(), F.struct("*").alias("row"))
            .join(retained_df, _DOCUMENT_KEY, "left")
            .select(
                "row",
                F.size(all_lines).cast("bigint").alias("n_lines"),
                let(
                    all_lines, lambda arr: F.transform(positions, lambda i: arr[i])
                ).alias("kept"),
            )
        )

    def _totals(self, runs: list[Run]) -> DataFrame:
        """Sum the document counts across ``runs`` using sort-merge joins.

        Aggregating their union would give incorrect results: Spark 4.1 omits the shuffle because
        the tables are bucketed, but then ignores the bucketing when it scans the files.
        """

        def merge_counts(older: DataFrame, newer: DataFrame) -> DataFrame:
            joined = older.join(
                newer.toDF(*_HASH_COLUMNS, "more").hint("merge"), _HASH_COLUMNS, "full"
            )
            return joined.selectExpr(
                *_HASH_COLUMNS, "zeroifnull(documents) + zeroifnull(more) AS documents"
            )

        return reduce(merge_counts, map(self._read, runs))

    def _stored(self) -> list[Run]:
        pattern = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)")
        matches = filter(None, map(pattern.fullmatch, self._folder.names()))
        return [Run(*map(int, match.groups())) for match in matches]

    def _write(self, counts: DataFrame, run: Run) -> None:
        with WorkFolder(
            self._spark, self._folder.uri, "_draft"
        ) as staging, self._alias() as table:
            (
                counts.repartition(run.buckets, *_HASH_COLUMNS)
                .write.bucketBy(run.buckets, *_HASH_COLUMNS)
                .sortBy(*_HASH_COLUMNS)
                .saveAsTable(table, format="parquet", path=(staging / "run").uri)
            )
            (staging / "run").move_to(self._folder / run.name)

    def _read(self, run: Run) -> DataFrame:
        location = (
            (self._folder / run.name).uri.replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._alias() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (high bigint, low bigint, documents bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _alias(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark tracks bucketing only in its catalog."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every line whose key appears in at least ``min_documents`` documents.

    The corpus is split into ``batches`` batches, added to a new :class:`LineIndex` and then cleaned
    against all runs, so the result does not depend on the number of batches.

    Returns:
        One row per input row with ``doc_id``, ``text`` (the remaining lines, in order), ``n_lines``
        and ``n_dropped``. Null or empty text counts as one blank line, and blank lines are always
        kept. A line is counted once per row that contains it, so duplicate rows count separately.
        Null ids are preserved.
    """
    return _build_report(_index_and_clean(docs, min_documents, batches))


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove boilerplate lines as in :func:`dedup_lines` and drop documents that become blank."""
    is_unchanged = F.size("kept") == F.col("n_lines")
    text = F.when(is_unchanged, F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return (
        _index_and_clean(docs, min_documents, batches)
        .filter(
            is_unchanged | F.exists("kept", lambda line: line.rlike(NON_WHITESPACE))
        )
        .select(F.inline(F.array(F.col("row").withField("text", text))))
    )


def _index_and_clean(docs: DataFrame, min_documents: int, batches: int) -> DataFrame:
    spark = docs.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark).uri, min_documents)
    hashes = _line_hashes(docs).withColumn(
        "batch", F.pmod(F.hash(*_DOCUMENT_KEY), F.lit(batches))
    )
    hashes = materialize(hashes, partition_by="batch")
    for batch in range(batches):
        index._add(hashes.filter(F.col("batch") == batch), batch)
    return index._clean(docs, hashes)


def _build_report(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "row.doc_id",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
    )


def _document_key_columns() -> list[Column]:
    """Return a join key that identifies a document even if its id is null or not unique."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Return each row's ``lines`` array: the hex hash of each line's key, or null if blank."""

    def hash_line(line: Column) -> Column:
        stripped = F.btrim(line, F.lit(_WHITESPACE))
        return let(stripped, lambda key: F.when(key != "", F.md5(ascii_lower(key))))

    lines = F.transform(_lines(F.col("text")), hash_line)
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        *_document_key_columns(), lines.alias("lines")
    )


def _count_documents(hashes: DataFrame) -> DataFrame:
    return (
        hashes.select(F.explode(F.array_distinct("lines")).alias("line"))
        .filter("line IS NOT NULL")
        .groupBy(*_split_hash(F.col("line")))
        .agg(F.count("*").alias("documents"))
    )


def _split_hash(hex_hash: Column) -> list[Column]:
    """Split a 128-bit hash into two signed longs, which sort and aggregate faster than strings."""
    return [
        F.conv(F.substring(hex_hash, start, 16), 16, -10).cast("bigint").alias(name)
        for name, start in zip(_HASH_COLUMNS, (1, 17))
    ]
