"""Test that queries with a SQL definition match DuckDB and that all queries handle empty tables."""

import random
from pathlib import Path

import pytest

from smeltery.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connect_duckdb,
    replace_random_words,
    generate_sentence,
    write_corpus,
)
from tests.support import AT_SCALE_SETTINGS, to_multiset, get_executed_plan, settings

QUERIES_WITH_SQL = [
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.boilerplate_lines,
    queries.url_verdicts,
    queries.benchmark_overlap,
]
QUERIES_WITHOUT_SQL = [
    queries.packed_pieces,
    queries.language_model_scores,
    queries.pseudonymised_documents,
    queries.document_licenses,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(1)
    items = [
        generate_sentence("item", 30),
        "One two",
        "a a a",
        None,
        "...",
        generate_sentence("item", 12),
        "émile ÉMILE",
    ]
    footers = ["Home | About", " home | ABOUT\t", "ÉTÉ", "été", "", "- item...", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_sentence(n, 60)}\n" + "\n".join(rng.choices(footers, k=4))
            for n in range(25)
        ),
        *(
            replace_random_words(generate_sentence("base", 100), n, n % 5)
            for n in range(20)
        ),
        *(
            f"{generate_sentence(n, 9)}, {replace_random_words(items[0], n, n % 3).upper()}!"
            for n in range(9)
        ),
        *(" ".join(rng.choices("ab", k=n)) for n in range(1, 60, 4)),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "HTTP://WWW.Example.ORG/es/x?next=http://a.com/de/",
        "http://example.org/ES/",
        "http://example.org/en/17#/es/",
        "http://notexample.org/es/",
        "http://example.org:8080/es/",
        "http://example.org?/es/",
        "ftp://É.com/de/\nü",
        "http://casino.example.com/fr/",
        "http://casino.example.com/en/",
        "http://a.net/com/de/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[(7 * n - 50, text) for n, text in enumerate(texts)],
        benchmark=[*zip(range(8, 15), items), (8, items[0]), (None, "trailing line")],
        pages=list(enumerate(urls)),
    )


def assert_matches_sql(result_df, query, data_dir):
    expected = connect_duckdb(data_dir).sql(queries.sql_definition(query))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
    assert "CartesianProduct" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, test_data, query):
    data_dir = str(test_data / "sf0.01")
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, odd_corpus, query
):
    with settings(spark, AT_SCALE_SETTINGS):
        assert_matches_sql(query(spark, odd_corpus), query, odd_corpus)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_every_sql_file_belongs_to_a_query():
    files = (Path(queries.__file__).parent / "sql").iterdir()
    assert {file.stem for file in files} == {
        query.__name__ for query in QUERIES_WITH_SQL
    }
