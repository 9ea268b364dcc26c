import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import queries
from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.llm.licenses import patience_align, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    connect_duckdb,
    documents,
    generate_sentence,
    with_clashing_columns,
)
from tests.support import to_multiset

MIT_TERMS = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len).split()


def longest_common_subsequence(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        previous = lengths[:]
        for j, right_item in enumerate(right):
            lengths[j + 1] = max(
                previous[j] + (left_item == right_item), previous[j + 1], lengths[j]
            )
    return lengths[-1]


@given(
    st.lists(st.integers(0, 12), max_size=14), st.lists(st.integers(0, 12), max_size=14)
)
@settings(deadline=None, database=None)
def test_alignment_is_monotonic_and_matches_lcs_for_unique_words(text, template):
    alignment = patience_align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in alignment
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(alignment, alignment[1:]))
    text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
    assert len(patience_align(text, template)) == longest_common_subsequence(
        text, template
    )


def test_aligns_repeated_words_between_anchors():
    text = "x a y B z a w C".split()
    template = "p a q B r a s C".split()
    assert patience_align(text, template) == [(1, 1), (3, 3), (5, 5), (7, 7)]


def test_each_template_matches_only_its_own_license_with_full_coverage(spark):
    license_texts = [
        textwrap.fill(" ".join(t.text.upper().split()), 30) for t in TEMPLATES
    ]
    texts = [
        f"é😀 {generate_sentence(1)} {license_text} {generate_sentence(2)}"
        for license_text in license_texts
    ]
    results = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        (match,) = results[doc_id].matches
        assert (match.license, match.coverage) == (template.license, 1)
        assert texts[doc_id][match.start : match.end] == license_texts[doc_id].rstrip(
            "."
        )


def test_web_footers_are_not_misclassified_as_more_permissive_licenses(spark):
    footers = {
        "licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "under the Creative Commons Attribution-ShareAlike License 3.0; see": "CC-BY-SA-3.0",
        "a Creative Commons Attribution-Noncommercial-No Derivative Works 3.0": "CC-BY-NC-ND-3.0",
        "Photo: Creative Commons Attribution Non-Commercial 2.0 Generic": "CC-BY-NC-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    }
    results = collect_by_doc_id(scan_licenses(documents(spark, list(footers))))
    assert [results[n].licenses for n in sorted(results)] == [
        [name] for name in footers.values()
    ]


def test_edits_reduce_coverage_until_no_license_matches(spark):
    texts = [
        " ".join(word for n, word in enumerate(MIT_TERMS) if n % 10 != 5),
        " ".join([*MIT_TERMS[:20], "of the Made Up Company", *MIT_TERMS[20:]]),
        " ".join(MIT_TERMS[:50]),
        " and so on ".join(MIT_TERMS),
        " ".join(reversed(MIT_TERMS)),
        "Released under the Imaginary License.",
    ]
    results = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    coverages = [
        [round(match.coverage, 1) for match in results[n].matches]
        for n in sorted(results)
    ]
    assert coverages == [[0.9], [1], [], [], [], []]


def test_handles_edge_case_rows_duplicates_and_notice_at_end_of_long_text(spark):
    notices = "Licensed under CC BY-SA 4.0. " * 3 + "All rights reserved. " * 3
    rows = [
        *EDGE_CASE_TEXTS,
        (None, notices),
        *[(90, generate_sentence(1, 400_000) + " All rights reserved")] * 2,
    ]
    rows += [(91, "All rights"), (92, "reserved")]
    results = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    assert len(results) == len(rows)
    assert all(
        row.matches or (row.licenses, row.category) == ([], None) for row in results
    )
    licensed_rows = [
        (r.doc_id, len(r.matches), r.category, *r.licenses)
        for r in results
        if r.matches
    ]
    assert to_multiset(licensed_rows) == {
        (None, 6, "proprietary", "All-Rights-Reserved", "CC-BY-SA-4.0"): 1,
        (90, 1, "proprietary", "All-Rights-Reserved"): 2,
    }


def test_breaks_ties_by_template_order(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "do as you like")
        for name in ("first", "second")
    ]
    assert scan_licenses(
        documents(spark, ["Do as you like!"]), tied_templates
    ).first().licenses == ["first"]


def test_detects_exactly_the_declared_licenses_in_sample_corpus(spark, test_data):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    results = collect_by_doc_id(
        queries.document_licenses(spark, str(test_data / "sf0.01"))
    )
    texts = (
        connect_duckdb(test_data / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    for doc_id, text in texts:
        assert results[doc_id].licenses == [
            name for notice, name in license_by_notice.items() if notice in text
        ]
    assert sum(bool(row.matches) for row in results.values()) > 10
