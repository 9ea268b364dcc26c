"""Detect license text in documents using patience alignment.

Words that occur exactly once in both a text span and a template serve as anchors. The longest
subsequence of anchors that has the same order on both sides is kept, and the gaps between them are
aligned recursively. Coverage is the fraction of the template's words that are aligned.

Any alignment that meets the coverage threshold must contain a minimum number of the template's
bigrams within a bounded span. Bigrams are counted for a whole batch at once, so only candidate
spans need to be aligned. No shuffle is required.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.batches import ALPHANUMERIC, Words, split_batches
from smeltery.llm.corpus import select_texts
from smeltery.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate

Pairs = list[tuple[int, int]]

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_EXTRA_WORD_COST = 0.5
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find all occurrences of ``templates``, ignoring case, punctuation and line breaks.

    Args:
        min_coverage: minimum fraction of both the template and the text span that must be
            aligned. When matches overlap, the highest score is kept; ties go to the first template.

    Returns:
        One row per input row with ``doc_id``; ``matches`` ordered by position, each with
        ``license``, ``category``, ``coverage`` and ``start`` and ``end`` code point offsets;
        sorted, distinct ``licenses``; and the most restrictive ``category``. Texts with no match,
        including null and empty ones, get empty arrays and a null category. Texts are searched in
        full. Duplicate rows and null ids are preserved. Other columns are ignored, and empty input
        produces empty output.
    """
    if not (templates and 0 < min_coverage <= 1):
        raise ValueError(
            "templates are needed, and a min_coverage above 0 and at most 1"
        )
    scanner = _Scanner(templates, min_coverage)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], scanner.scan(batch["text"])], _SCAN_SCHEMA
            )

    matched_categories = F.filter(
        F.lit(list(CATEGORIES)), lambda c: F.array_contains("matches.category", c)
    )
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
        .withColumn("licenses", F.sort_array(F.array_distinct("matches.license")))
        .withColumn("category", F.try_element_at(matched_categories, F.lit(-1)))
    )


def patience_align(text: Sequence, template: Sequence) -> Pairs:
    """Return aligned (``text`` index, ``template`` index) pairs, increasing in both indices."""
    aligned: Pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, tmpl_start, tmpl_end = gaps.pop()
        # Extend each anchor over adjacent matching words, even if they are not unique.
        while (
            0 < start < end
            and tmpl_start < tmpl_end
            and text[start] == template[tmpl_start]
        ):
            aligned.append((start, tmpl_start))
            start, tmpl_start = start + 1, tmpl_start + 1
        while start < end < len(text) and tmpl_start < tmpl_end:
            if text[end - 1] != template[tmpl_end - 1]:
                break
            end, tmpl_end = end - 1, tmpl_end - 1
            aligned.append((end, tmpl_end))

        text_unique, tmpl_unique = _unique_word_positions(
            text, start, end
        ), _unique_word_positions(template, tmpl_start, tmpl_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, tmpl_unique[w])
                for w, pos in text_unique.items()
                if w in tmpl_unique
            ]
        )
        for pos, tmpl_pos in anchors:
            gaps.append((start, pos, tmpl_start, tmpl_pos))
            start, tmpl_start = pos + 1, tmpl_pos + 1
        if anchors:
            gaps.append((start, end, tmpl_start, tmpl_end))
        aligned += anchors
    return sorted(aligned)


def _unique_word_positions(words: Sequence, start: int, end: int) -> dict:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def _longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _trim_alignment(aligned: Pairs) -> Pairs:
    """Return the highest-scoring segment, scoring 1 per aligned word minus a gap penalty."""
    best, score, start = (0.0, 0, 0), 0.0, 0
    for i, (pos, _) in enumerate(aligned):
        score -= _EXTRA_WORD_COST * (pos - aligned[i - 1][0] - 1) if i else 0
        if score < 0:
            score, start = 0.0, i
        score += 1
        best = max(best, (score, -start, i + 1))
    return aligned[-best[1] : best[2]]


class _Occurrence(NamedTuple):
    fit: float
    first: int
    end: int
    coverage: float
    template: LicenseTemplate


class _EncodedTemplate:
    """A dictionary-encoded template with search bounds derived from the minimum coverage."""

    def __init__(
        self, template: LicenseTemplate, words: list, required: list, coverage: float
    ):
        if len(words) < 2:
            raise ValueError(
                f"a wording of {template.license} has fewer than two words"
            )
        self._template = template
        self._words = words
        self._required = set(required)
        self._min_coverage = coverage
        self.pairs = _bigram_codes(np.array(words))
        self._longest = int(len(words) / coverage + 1e-9)
        # Each missing or extra word breaks at most one aligned bigram.
        min_words = math.ceil(coverage * len(words) - 1e-9)
        self._least_pairs = max(
            1, math.ceil(min_words * (3 - 1 / coverage) - len(words) - 1 - 1e-9)
        )

    def promising(self, hits: np.ndarray) -> np.ndarray:
        """Return candidate starts: bigram hits followed by enough others within the max span."""
        last_hits = hits[self._least_pairs - 1 :]
        return hits[: len(last_hits)][
            last_hits - hits[: len(last_hits)] < self._longest
        ]

    def occurrences(
        self, text: np.ndarray, candidates: np.ndarray
    ) -> Iterator[_Occurrence]:
        """Yield this template's occurrences in ``text`` by aligning at each candidate start."""
        prev_match_end, skip_to = 0, 0
        for candidate in candidates.tolist():
            if candidate < skip_to:
                continue
            search_start = max(
                prev_match_end, candidate - self._longest + self._least_pairs
            )
            aligned = self._align(text, search_start, candidate + self._longest)
            if aligned and aligned[0][0] > candidate:
                # The candidate was a spurious hit before the match, so the end may be truncated.
                aligned = self._align(text, search_start, aligned[0][0] + self._longest)
            if not aligned:
                continue
            start = aligned[0][0]
            end = aligned[-1][0] + 1
            n_aligned = len(aligned)
            coverage = n_aligned / len(self._words)
            if min(coverage, n_aligned / (end - start)) < self._min_coverage:
                continue
            skip_to = end
            if self._required <= {self._words[tmpl_pos] for _, tmpl_pos in aligned}:
                score = (
                    2 * n_aligned
                    - len(self._words)
                    - _EXTRA_WORD_COST * (end - start - n_aligned)
                )
                yield _Occurrence(score, start, end, coverage, self._template)
                prev_match_end = end

    def _align(self, text: np.ndarray, start: int, end: int) -> Pairs:
        aligned = _trim_alignment(patience_align(text[start:end].tolist(), self._words))
        return [(start + pos, tmpl_pos) for pos, tmpl_pos in aligned]


class _Scanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        texts = [
            text
            for template in templates
            for text in (template.text, template.required)
        ]
        words = Words(pa.array(texts), ALPHANUMERIC)
        codes = [
            part.tolist() for part in np.split(words.codes + 1, words.bounds[1:-1])
        ]
        self._vocabulary = words.distinct
        self._wordings = [
            _EncodedTemplate(*args, min_coverage)
            for args in zip(templates, codes[::2], codes[1::2])
        ]
        self._all_pairs = np.unique(
            np.concatenate([encoded.pairs for encoded in self._wordings])
        )

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        words = Words(texts, ALPHANUMERIC)
        vocab_codes = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        codes = vocab_codes[words.codes]
        bigrams = _bigram_codes(codes)
        positions = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        positions = positions[np.isin(bigrams[positions], self._all_pairs)]

        matches_by_row: list[list[_Occurrence]] = [[] for _ in range(len(texts))]
        for template in self._wordings:
            starts = template.promising(
                positions[np.isin(bigrams[positions], template.pairs)]
            )
            row_offsets = np.searchsorted(starts, words.bounds)
            for row in np.flatnonzero(np.diff(row_offsets)):
                row_start, row_end = words.bounds[row : row + 2]
                relative_starts = (
                    starts[row_offsets[row] : row_offsets[row + 1]] - row_start
                )
                matches_by_row[row] += template.occurrences(
                    codes[row_start:row_end], relative_starts
                )
        return [
            _resolve_overlaps(texts[row], matches) if matches else []
            for row, matches in enumerate(matches_by_row)
        ]


def _bigram_codes(codes: np.ndarray) -> np.ndarray:
    return codes[:-1].astype(np.int64) << 32 | codes[1:]


def _resolve_overlaps(text: pa.Scalar, candidates: list[_Occurrence]) -> list[dict]:
    """Greedily select non-overlapping matches by score and return them with code point offsets."""
    decoded = text.as_buffer().to_pybytes().decode(errors="replace")
    spans = [word.span() for word in _WORD.finditer(decoded)]
    is_covered = np.zeros(len(spans), bool)
    matches = []
    for _, start, end, coverage, template in sorted(candidates, key=lambda c: -c.fit):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            values = (template.license, template.category, coverage)
            matches.append(
                dict(
                    zip(
                        _MATCH_TYPE.names, (*values, spans[start][0], spans[end - 1][1])
                    )
                )
            )
    return sorted(matches, key=lambda match: match["start"])
