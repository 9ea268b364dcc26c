"""Tests for parsing raw order lines. All lines, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime

from smeltery.audits.feeds import dq_bucket_schema_drift
from smeltery.plans.bronze import BAD_LINES, TILL_ORDERS, land_order_files
from smeltery.sources.extract import TABLES
from smeltery.sources.order_files import parse_order_lines
from smeltery.sources.schemas import ORDER_SCHEMA
from tests.support import to_multiset, create_df, write_extract

GOOD_LINES = {
    "{}": {},
    f'{{"ignored": {"9" * 1200}, "deep": {"[" * 1100}{"]" * 1100}}}': {},
    '{"order_id": {"a": 1, "a": 2}, "order_id": "a"}': {"order_id": "a"},
    ' {"order_id": null, "Customer_ID": "x", "promo": {"order_id": [1]}} ': {},
    '{"customer_id": -9223372036854775808}': {"customer_id": -(2**63)},
    '{"customer_id": "x", "customer_id": 7}': {"customer_id": 7},
    '{"customer_id": 7, "customer_id": null}': {},
    r'{"item_name": " \"\u00e9\n\ud83d\ude00", "item_id": ""}': {
        "item_name": ' "é\n😀',
        "item_id": "",
    },
    '{"delivered_on": "2024-03-10 02:30:00"}': {
        "delivered_on": datetime(2024, 3, 10, 2, 30)
    },
    '{"delivered_on": "2024-02-29 00:00:00.000001"}': {
        "delivered_on": datetime(2024, 2, 29, microsecond=1)
    },
}
BAD = [
    *(
        "null",
        "7",
        "text",
        "[]",
        "[{}]",
        "\t",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{"a": 1,}',
    ),
    *("{'order_id': 'a'}", '{order_id: "a"}', '{"a": NaN}', '{"a": 01}'),
    *(f'{{"order_id": {value}}}' for value in ("7", "true", "{}", '["a"]')),
    *(f'{{"order_id": {value}}}' for value in ("[x]", "{a}", '{"a": 1, "a": 2}')),
    *('{"customer_id": [1 2]}', '{}], "values": [{}, {}'),
    *(
        f'{{"customer_id": {value}}}'
        for value in ('"7"', "7.0", "7e0", "true", str(2**63))
    ),
    *(
        f'{{"delivered_on": "{timestamp}"}}'
        for timestamp in (
            "",
            "2024-01-05",
            "2023-02-29 00:00:00",
            "2024-01-05 24:00:00",
            "2024-01-05 23:59:60",
            "2024-01-05T09:00:00",
            "2024-1-5 09:00:00",
            "2024-01-05 09:00:00Z",
            "2024-01-05 09:00:00.",
            "2024-01-05 09:00:00.1234567",
            r"2024-01-05 09:00:00\n",
        )
    ),
]
BLANK_LINES = ["", "   "]


def make_line_rows(lines) -> list[tuple]:
    return [("till.jsonl", line_no, line, "r1") for line_no, line in enumerate(lines)]


def test_classifies_every_line_and_populates_fields_only_for_valid_lines(spark):
    lines = [*GOOD_LINES, *BAD, *BLANK_LINES]
    parsed_rows = parse_order_lines(
        create_df(spark, TABLES["order_bucket"], make_line_rows(lines))
    ).collect()
    actual = {
        lines[row.line_no]: (
            row.verdict,
            {name: row[name] for name in ORDER_SCHEMA if row[name] is not None},
        )
        for row in parsed_rows
    }
    assert actual == (
        {line: ("good", fields) for line, fields in GOOD_LINES.items()}
        | dict.fromkeys(BAD, ("bad", {}))
        | dict.fromkeys(BLANK_LINES, ("blank", {}))
    )


def test_fuzzed_line_validity_matches_strict_reference_parser(spark):
    seed_line = '{"order_id": "a\\n", "customer_id": 12, "item_id":null, "x":[1.5,{"item_name":true}]}'
    mutations = [*'{}[]",:\\ 0-e.x', "", "[]", "{}"]
    rng, lines = random.Random(0), []
    for _ in range(3_000):
        chars = list(seed_line)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 4)] = rng.choice(mutations)
        lines.append("".join(chars))

    def is_valid(line: str) -> bool:
        try:
            fields = json.loads(line)
        except ValueError:
            return False
        types = {"order_id": str, "customer_id": int, "item_id": str, "item_name": str}
        return all(
            type(fields.get(name)) in (field_type, type(None))
            for name, field_type in types.items()
        )

    parsed_rows = parse_order_lines(
        create_df(spark, TABLES["order_bucket"], make_line_rows(lines))
    ).collect()
    valid_lines = {lines[row.line_no] for row in parsed_rows if row.verdict == "good"}
    assert valid_lines == set(filter(is_valid, lines)) and len(valid_lines) > 100


def test_ingesting_corrected_file_clears_its_quarantined_lines(spark, warehouse):
    def ingest(*lines):
        land_order_files(
            warehouse, create_df(spark, TABLES["order_bucket"], make_line_rows(lines))
        )
        return to_multiset(
            warehouse.table(BAD_LINES).read(), "file_path", "line_no", "line_text"
        )

    assert ingest("{}", '{"order_id', " ") == to_multiset(
        [("till.jsonl", 1, '{"order_id')]
    )
    assert ingest("{}", '{"order_id": "a"}') == to_multiset([])
    assert to_multiset(warehouse.table(TILL_ORDERS).read(), "order_id") == to_multiset(
        [(None,), ("a",)]
    )


def test_schema_drift_reports_raw_json_types_and_uses_last_duplicate_key(
    spark, tmp_path
):
    lines = [
        r'{"a": 1, "b": "{}", "a": [1], "": "7", "q\"": {"a": true}, "A": false, "b": "null"}',
        '{"customer_id": 1e400, "order_id": 7, "item_id": null}',
        '{"cut": 1',
        '{"twice": 1}{"twice": 1}',
    ]
    extract_dir = write_extract(tmp_path, {"order_bucket": make_line_rows(lines)})
    drift_df = dq_bucket_schema_drift(spark, extract_dir)
    assert to_multiset(
        drift_df, "field_name", "json_type", "is_expected"
    ) == to_multiset(
        [
            ("a", "array", False),
            ("b", "string", False),
            ("", "string", False),
            ('q"', "object", False),
            ("A", "boolean", False),
            ("customer_id", "number", True),
            ("order_id", "number", False),
            ("item_id", "null", True),
        ]
    )
