"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from smeltery.llm.batches import (
    Words,
    sizes_to_offsets,
    pack,
    concat_ranges,
    split_batches,
    unpack,
)
from smeltery.llm.corpus import select_texts

ID_TYPE = "<u4"

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 512
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_CLOSING_PUNCTUATION = '.,;:!?")#$%&*'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``max_tokens``.

    Args:
        tokenizer_path: path to a ``tokenizers`` library file. Only needed on the driver.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
        document), ``length`` and ``ids`` (little-endian uint32). Only a document's last piece can
        be shorter than ``max_tokens``. Null or empty text encodes to just ``eos_token_id``.
        Duplicate rows produce duplicate pieces, and a null ``doc_id`` passes through.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encoder_factory = _select_encoder(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or encoder_factory(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pack(
                        np.insert(ids, offsets[1:], eos_token_id),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(docs).mapInArrow(tokenize_batches, schema)


def _select_encoder(tokenizer_json: str) -> Callable[[str], "_TextEncoder"]:
    """Return an encoder factory, preferring the cached word-level encoder.

    Word-level encoding requires a tokenizer that has end-of-word markers and encodes each word
    independently of case, whitespace and the text after it.
    """
    ends_word = _word_end_mask(tokenizer_json)
    if not ends_word.any():
        return _TextEncoder
    word_encoder_factory = partial(_WordEncoder, ends_word=ends_word)
    probe = pa.array(
        [" It's  One\ttext,\r\nwith 12\x0bkinds\x0cof - Café... ENDINGS?! \n"]
    )
    encoder = word_encoder_factory(tokenizer_json)
    ids_match = np.array_equal(
        encoder.encode(probe)[0], _TextEncoder.encode(encoder, probe)[0]
    )
    return word_encoder_factory if ids_match else _TextEncoder


def _word_end_mask(tokenizer_json: str) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens with the end-of-word suffix."""
    config = json.loads(tokenizer_json)
    vocab = config["model"]["vocab"]
    ends_word = np.zeros(len(vocab) + len(config["added_tokens"]), bool)
    if suffix := config["model"].get("end_of_word_suffix"):
        ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
    return ends_word


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = [self._ids_of(text) for text in _decode_strings(texts)]
        return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_TextEncoder):
    """Encoder that caches each word's token ids within a task, which is several times faster."""

    def __init__(self, tokenizer_json: str, ends_word: np.ndarray):
        super().__init__(tokenizer_json)
        self._ends_word = ends_word
        self._parts = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        part_ids, part_offsets = unpack(
            self._recall(parts.dictionary).take(parts.indices), ID_TYPE
        )
        ids, word_offsets = unpack(
            pack(part_ids, part_offsets[::2]).take(words.codes), ID_TYPE
        )
        return ids, word_offsets[words.bounds]

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Return the packed token ids for each of the distinct ``parts``, encoding cache misses."""
        part_indices = (
            pc.index_in(self._parts, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        is_plain = _is_plain(parts)
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_plain, ~is_plain)
        )
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self._parts) + np.arange(len(misses))

        encoded = [self._ids]
        for indices, encode in (
            (plain_misses, self._encode_together),
            (other_misses, self._encode_apart),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                encoded.append(
                    encode(parts.take(indices[start : start + _WORDS_PER_CALL]))
                )
        ids = pa.concat_arrays(encoded)
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._parts = pa.concat_arrays([self._parts, parts.take(misses)])[
            :_REMEMBERED_WORDS
        ]
        self._ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` as a single string and split the ids at the end-of-word tokens.

        Falls back to encoding each word separately if the segment and word counts differ.
        """
        ids = self._ids_of(" ".join(words.to_numpy(zero_copy_only=False)))
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            pack(ids, offsets)
            if len(offsets) == len(words) + 1
            else self._encode_apart(words)
        )

    def _encode_apart(self, parts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_strings(parts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return pack(
            np.fromiter(chain(*ids), ID_TYPE), sizes_to_offsets([*map(len, ids)])
        )


def _is_plain(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its ASCII-lowercased stem and its trailing punctuation.

    If the stem does not match ``_PLAIN_WORD``, the parts are the whole word and an empty string.
    """
    data, word_offsets = unpack(words, np.uint8)
    stems = pc.ascii_rtrim(words, _CLOSING_PUNCTUATION)
    is_plain = _is_plain(stems)
    part_offsets = np.repeat(word_offsets, 2)[1:]
    part_offsets[1::2] = np.where(
        is_plain,
        word_offsets[:-1] + pc.binary_length(stems).to_numpy(),
        word_offsets[1:],
    )
    parts = pack(data, part_offsets).view(pa.string()).cast(pa.large_string())
    return pc.if_else(np.repeat(is_plain, 2), pc.ascii_lower(parts), parts)


def _decode_strings(column: pa.Array) -> list[str]:
    """Decode a string column, replacing invalid UTF-8 that Spark allows but the tokenizer rejects."""
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]
