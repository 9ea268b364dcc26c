"""URL filtering with a bit-parallel automaton that matches all glob rules in a single pass.

Each position in each pattern maps to one bit in a state vector of 64-bit words. Each input byte
shifts and masks the state (Shift-And; Baeza-Yates and Gonnet, "A new approach to text
searching", 1992), and wildcards are self-loops. There is no backtracking, so the cost is the URL
length times the number of state words, regardless of the patterns.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import LOWER_CASE, unpack
from smeltery.llm.expressions import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Separates the host from the path. It cannot occur in either, and wildcards never match it.
_HOST_PATH_SEPARATOR = "#"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_MAX_STATE_WORDS = 1 << 18
_PORT = re.compile(r":[0-9]*\Z")
# Percent-encoded letters, digits and "-._~", which are equivalent to the literals (RFC 3986).
_UNRESERVED_ESCAPE = re.compile("(?i)%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)")


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs whose host and path fully match the given globs.

    ``*`` matches any sequence of characters and ``?`` matches a single character. A host glob
    starting with ``*.`` also matches the bare domain. When several rules match, the highest
    ``priority`` wins. Ties are broken by most literal characters, then block over allow, then
    rule order.
    """

    name: str
    verdict: str
    host: str = "*"
    path: str = "*"
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"rule {self.name!r} must {ALLOW} or {BLOCK}")

    @property
    def pattern(self) -> bytes:
        """The glob to match against a canonical URL of the form ``.<host>#<path>``."""
        host = self.host if self.host.startswith("*.") else f".{self.host}"
        return (
            host.encode().translate(LOWER_CASE)
            + (_HOST_PATH_SEPARATOR + self.path).encode()
        )

    @property
    def precedence(self) -> tuple[int, int, bool]:
        literal_count = sum(
            char not in "*?" for char in self.host.removeprefix("*.") + self.path
        )
        return self.priority, literal_count, self.verdict == BLOCK


def site_rule(verdict: str, prefix: str) -> UrlRule:
    """A rule such as ``example.org/docs/``: a host with its subdomains, and the start of a path."""
    host, slash, path = prefix.partition("/")
    return UrlRule(prefix, verdict, f"*.{host}", f"{slash}{path}*")


# Page categories that are rarely worth training on. Any default-priority rule overrides them.
LOW_VALUE_RULES = (
    UrlRule("gambling", BLOCK, host="*casino*", priority=-1),
    UrlRule("gambling", BLOCK, host="*-bets.*", priority=-1),
    UrlRule("pharmacy spam", BLOCK, host="*-pills.*", priority=-1),
    UrlRule("adult", BLOCK, host="*.adult-*", priority=-1),
    UrlRule("adult", BLOCK, host="*porn*", priority=-1),
    UrlRule("adult", BLOCK, host="*.xxx", priority=-1),
    UrlRule("link spam", BLOCK, host="*.spam-*", priority=-1),
    UrlRule("advertising", BLOCK, host="*.ads-*", priority=-1),
    UrlRule("site administration", BLOCK, path="*/wp-admin/*", priority=-1),
    UrlRule("program download", BLOCK, path="*.exe", priority=-1),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased; the path continues up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``. URLs are
    not truncated and rows are processed independently, so duplicate rows and null ids pass through.
    There is no shuffle. Other columns are ignored, and empty input produces empty output.

    Args:
        normalize: apply :func:`normalize_url` before matching, so that equivalent forms of a URL
            cannot bypass the rules. The returned ``host`` and ``path`` are unaffected.
    """
    ranked_rules = sorted(rules, key=lambda rule: rule.precedence, reverse=True)
    names = pa.array([*(rule.name for rule in ranked_rules), None], pa.string())
    verdicts = pa.array(
        [*(rule.verdict for rule in ranked_rules), default], pa.string()
    )
    automaton = GlobAutomaton([rule.pattern for rule in ranked_rules])

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = (
                _normalize_urls(batch["canonical"]) if normalize else batch["canonical"]
            )
            rule_indices = automaton.first_match(urls)
            result = batch.drop_columns("canonical").append_column(
                "rule", names.take(rule_indices)
            )
            yield result.append_column("verdict", verdicts.take(rule_indices))

    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_df = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn(
        "canonical", F.concat(F.lit("."), "host", F.lit(_HOST_PATH_SEPARATOR), "path")
    )
    return parsed_df.mapInArrow(
        classify_batches,
        "page_id bigint, host string, path string, rule string, verdict string",
    )


def normalize_url(host: str, path: str) -> tuple[str, str]:
    """Normalize a host and path the way a server would interpret them.

    Strips the user info, port and trailing dot from the host. In the path, decodes percent-encoded
    unreserved characters, drops empty segments and resolves ``.`` and ``..``.
    """
    raw_segments = _UNRESERVED_ESCAPE.sub(
        lambda match: chr(int(match[1], 16)), path
    ).split("/")
    segments: list[str] = []
    for segment in raw_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if raw_segments[-1] in ("", ".", ".."):
        segments.append("")
    return _PORT.sub("", host.rpartition("@")[2]).rstrip("."), "/" + "/".join(segments)


def _normalize_urls(canonical: pa.Array) -> pa.Array:
    urls = (url.as_buffer().to_pybytes().decode(errors="replace") for url in canonical)
    normalized = (normalize_url(*url[1:].split(_HOST_PATH_SEPARATOR)) for url in urls)
    return pa.array(
        (f".{host}{_HOST_PATH_SEPARATOR}{path}" for host, path in normalized),
        canonical.type,
    )


class GlobAutomaton:
    """Shift-And matcher that packs multiple glob patterns into one bit vector.

    Each pattern uses a start bit plus one bit for each byte other than ``*``.
    """

    def __init__(self, patterns: Sequence[bytes]):
        self._words = sum(len(pattern) + 1 for pattern in patterns) // 64 + 1
        self._enter = np.zeros((256, self._words), np.uint64)
        self._stay = np.zeros((256, self._words), np.uint64)
        self._initial = np.zeros(self._words, np.uint64)
        self._final = np.zeros(self._words, np.uint64)
        self._final_bits = np.zeros(len(patterns), np.int64)

        is_non_separator = np.arange(256) != ord(_HOST_PATH_SEPARATOR)
        is_char_start = is_non_separator.copy()
        is_char_start[_CONTINUATION_BYTES] = False
        bit = 0
        for pattern_index, pattern in enumerate(patterns):
            self._initial[bit // 64] |= _bit_mask(bit)
            for byte in pattern:
                if byte == ord("*"):
                    self._stay[is_non_separator, bit // 64] |= _bit_mask(bit)
                    continue
                bit += 1
                if byte == ord("?"):
                    self._enter[is_char_start, bit // 64] |= _bit_mask(bit)
                    self._stay[_CONTINUATION_BYTES, bit // 64] |= _bit_mask(bit)
                else:
                    self._enter[byte, bit // 64] |= _bit_mask(bit)
            self._final[bit // 64] |= _bit_mask(bit)
            self._final_bits[pattern_index] = bit
            bit += 1

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first fully matching pattern, or the pattern count if none."""
        data, offsets = unpack(texts, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _MAX_STATE_WORDS // self._words)
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            accepted = self._run(data, offsets[indices], lengths[indices]) & self._final
            bits = np.unpackbits(
                accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
            )
            lowest_set_bit = np.where(
                accepted.any(axis=1), bits.argmax(axis=1), 64 * self._words
            )
            matches[indices] = np.searchsorted(self._final_bits, lowest_set_bit)
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over all texts in lockstep and return each text's final state.

        Texts must be sorted by descending length, so that the unfinished ones form a prefix.
        """
        states = np.tile(self._initial, (len(starts), 1))
        for position, active_count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:active_count]
            byte = data[starts[:active_count] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:active_count] = (shifted & self._enter[byte]) | (
                state & self._stay[byte]
            )
        return states


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
