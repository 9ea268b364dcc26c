"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import re

import pytest

from smeltery.llm.corpus import read_table
from smeltery.llm.pii import replace_pii
from smeltery.llm.pii_kinds import GIVEN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_sentence,
    with_clashing_columns,
)
from tests.support import to_multiset, get_executed_plan

# Each case is (input text, expected entity kinds, regex the output must match).
CASES = {
    "email": (
        "jo.7@mail.example.org.",
        ["email"],
        r"[a-z][aeiou]\.\d@[a-z]{4}\.example\.com\.",
    ),
    "shouted": (
        "JO.7@MAIL.EXAMPLE.ORG!!",
        ["email"],
        r"[A-Z]{2}\.\d@[A-Z]{4}\.EXAMPLE\.COM!!",
    ),
    "ip": ("at 192.0.2.17:80", ["ip_address"], r"at [12]\d\d\.\d\.\d\.\d\d:80"),
    "ipv6": ("[2001:db8::7a]:80", ["ipv6_address"], r"\[2001:[a-f]{2}\d::\d[a-f]\]:80"),
    "full ipv6": ("2001:DB8:0:1:2:3:4:5", ["ipv6_address"], r"2001:[A-F]{2}\d(:\d){6}"),
    "mac": (
        "00:00:5e:00:53:af",
        ["mac_address"],
        r"(\d\d:){2}\d[a-f](:\d\d){2}:[a-f]{2}",
    ),
    "dashed mac": (
        "00-00-5E-00-53-AF",
        ["mac_address"],
        r"(\d\d-){2}\d[A-F](-\d\d){2}-[A-F]{2}",
    ),
    "street": (
        "at 12b Old Vantor Road,",
        ["street_address"],
        r"at [1-9]\d[a-z] \w{3} \w{6} Road,",
    ),
    "card": ("4000 1234 5678 9010", ["card_number"], r"4\d{3}( \d{4}){3}"),
    "bare card": ("4000123456789010$$$", ["card_number"], r"4\d{15}\$\$\$"),
    "phone": ("+1 (202) 555-0143", ["phone_number"], r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "local phone": ("电话202.555.0143", ["phone_number"], r"电话\d{3}\.\d{3}\.\d{4}"),
    "foreign phone": ("+49 30 23125000", ["phone_number"], r"\+49 \d\d \d{8}"),
    "ssn": ("000-12-3456", ["social_security_number"], r"\d{3}-\d\d-\d{4}"),
    "iban": ("DE00 1234 5678 0000 1111 22", ["iban"], r"DE\d\d( \d{4}){4} \d\d"),
    "token": ('token = "00ff00ff00ff"', ["secret"], r'token = "(\d\d[a-f]{2}){3}"'),
    "key": (
        "use sk-madeUpmadeUpmadeUp",
        ["secret"],
        r"use sk-([a-z]{4}[AEIOU][a-z]){3}",
    ),
    "names": (
        "Mary Quill met Dr. Vantor. Later Quill, or Mary, left with John Quill.",
        ["given_name", *["surname"] * 3, "given_name", "given_name", "surname"],
        r"(\w+) ([A-Z][a-z]{4}) met Dr\. [A-Z][a-z]{5}\. Later \2, or \1, left with \w+ \2\.",
    ),
    "cyrillic": (
        "Анна Петрова и Иван Петров",
        ["given_name", "surname"] * 2,
        r"[А-Я][а-я]+ ([А-Я][а-я]{3})ова и [А-Я][а-я]+ \1ов",
    ),
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-01-16 costs 1,234.50, see a@b or 999.1.1.1.",
    "The password: forgotten. Maryland has a Dream. Order 12345678901234567890.",
    "Run 24-01-16-02-13-00 at 12:30:45 calls face::add on 2024:12 Road trips.",
]


def extract_surrogates(row) -> list[str]:
    return [row.text[start : start + length] for _, start, length in row.entities]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rewritten(spark) -> dict:
    rows = collect_by_doc_id(
        replace_pii(documents(spark, [case[0] for case in CASES.values()]), "first")
    )
    return {name: rows[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_surrogate_preserves_kind_script_and_format(rewritten, name):
    text, expected_kinds, expected_pattern = CASES[name]
    assert [entity.kind for entity in rewritten[name].entities] == expected_kinds
    assert re.fullmatch(expected_pattern, rewritten[name].text)
    assert not any(
        surrogate in text for surrogate in extract_surrogates(rewritten[name])
    )


def test_surrogates_are_consistent_across_documents_and_formats(rewritten):
    assert (
        extract_surrogates(rewritten["email"])[0].upper()
        == extract_surrogates(rewritten["shouted"])[0]
    )
    assert extract_digits(rewritten["card"].text) == extract_digits(
        rewritten["bare card"].text
    )
    assert extract_digits(rewritten["phone"].text) == "1" + extract_digits(
        rewritten["local phone"].text
    )
    assert (
        rewritten["mac"].text.upper().replace(":", "-") == rewritten["dashed mac"].text
    )


def test_surrogates_preserve_gender_and_have_valid_check_digits(rewritten):
    latin = extract_surrogates(rewritten["names"])
    cyrillic = extract_surrogates(rewritten["cyrillic"])
    assert (
        latin[0] in GIVEN_NAMES["female", "Latin"]
        and latin[5] in GIVEN_NAMES["male", "Latin"]
    )
    assert cyrillic[0] in GIVEN_NAMES["female", "Cyrillic"]
    assert cyrillic[2] in GIVEN_NAMES["male", "Cyrillic"]
    card_digits = reversed(extract_digits(rewritten["card"].text))
    assert (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(card_digits))
        % 10
        == 0
    )
    iban = rewritten["iban"].text.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_avoid_collisions_in_small_value_space(spark, at_scale):
    names = [consonant + vowel for consonant in "BCDFGH" for vowel in "aeiou"]
    rows = collect_by_doc_id(
        replace_pii(documents(spark, [f"Dr. {name}" for name in names] * 2), "first")
    )
    surrogates = [extract_surrogates(rows[doc_id])[0] for doc_id in sorted(rows)]
    assert surrogates[: len(names)] == surrogates[len(names) :]
    assert len({*surrogates, *names}) == 2 * len(names)


def test_handles_edge_cases_and_long_text_with_different_secret(spark, rewritten):
    card = CASES["card"][0]
    filler = generate_sentence(1, 200_000)
    rows = [
        *NON_PII_TEXTS,
        (None, card),
        (90, card),
        (90, card),
        (91, f"{filler} {card}"),
    ]
    result_df = replace_pii(with_clashing_columns(documents(spark, rows)), "second")
    texts = [row[:2] for row in result_df.collect()]
    surrogate = dict(texts)[None]
    assert surrogate not in (card, rewritten["card"].text)
    replaced_rows = [
        (None, surrogate),
        (90, surrogate),
        (90, surrogate),
        (91, f"{filler} {surrogate}"),
    ]
    assert to_multiset(texts) == to_multiset(
        [*enumerate(NON_PII_TEXTS), *replaced_rows]
    )
    assert "Python" not in get_executed_plan(result_df)


def test_replaces_all_pii_in_sample_corpus_and_preserves_other_documents(
    spark, test_data
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\d{16}|\d+\) \d+-\d{4}|[0-9a-f]{40}"
    )
    docs_df = read_table(spark, f"{test_data}/sf0.01", "documents")
    results = collect_by_doc_id(replace_pii(docs_df, "first"))
    match_count = 0
    for doc in docs_df.collect():
        originals = pii_pattern.findall(doc.text)
        match_count += len(originals)
        assert not any(original in results[doc.doc_id].text for original in originals)
        assert originals or results[doc.doc_id].text == doc.text
    assert match_count > 20
