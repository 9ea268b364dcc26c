"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from smeltery.llm.corpus import TABLES

SYLLABLES = "ka lo mi ter sun bra vo né pli dor za wü".split()
STOP_WORDS = "the of and to in".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "One  TWO",
    "Émile ÉMILE émile   İ ß 😀😀 中文",
    "a a a a a a",
    "null\x00byte and \x7f delete \x1c\x85",
    "it's <|endoftext|> 'quoted' é ́ 1234",
    "trailing line\r\n",
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    row kept lines places n_lines n_words batch high count size node bucket bands rank length ids
    piece start mentions gaps pattern kind value matches category block score host path rule part
""".split()


def generate_sentence(seed, num_words: int = 80) -> str:
    """Generate a sentence of synthetic words that passes the quality rules."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=3))
        return rng.choice(STOP_WORDS) if position % 4 == 0 else synthetic_word

    return " ".join(map(generate_word, range(num_words)))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, whose id is their index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        arrow_table("doc_id bigint, text string", rows_with_ids)
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def arrow_table(schema_ddl: str, rows) -> pa.Table:
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        (name, arrow_types[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(output_dir: Path, **tables) -> str:
    """Write a corpus as Parquet. Omitted tables are empty and missing columns are null."""
    for name, schema_ddl in TABLES.items():
        pq.write_table(
            arrow_table(schema_ddl, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
