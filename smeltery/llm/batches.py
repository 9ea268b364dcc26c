"""Vectorized processing of Arrow text batches as flat numpy arrays, avoiding per-word loops."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: str = "") -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )


LOWER_CASE = build_translation_table()
# Keeps digits, letters and all non-ASCII characters.
ALPHANUMERIC = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(np.diff(offsets // max_bytes, prepend=-1)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of ``values[offsets[i]:offsets[i + 1]]`` in row ``i``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of ``column``. The inverse of :func:`pack`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class Words:
    """The flattened, dictionary-encoded words of a non-null text column, split on ASCII whitespace.

    Args:
        translation: a byte table from :func:`build_translation_table`, applied before splitting.

    Attributes:
        distinct: the vocabulary of unique words.
        codes: each word's index in ``distinct``.
        bounds: word offsets; text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        data, offsets = unpack(texts, np.uint8)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(translation)),
        ]
        tokens = pc.ascii_split_whitespace(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches and processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.codes)) + self.owners() * (ngram_size - 1)
        padded = np.zeros(
            len(self.codes) + len(self.counts) * (ngram_size - 1), np.uint64
        )
        padded[positions] = self.distinct_hashes()[self.codes]
        hashes = padded.copy()
        for shift in range(1, ngram_size):
            hashes *= _GRAM_MULTIPLIER
            hashes[:-shift] += padded[shift:]
        return hashes[positions]

    def spelled(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode the ``sizes[i]`` words starting at ``starts[i]`` into row ``i`` of a list column."""
        words = self.distinct.take(self.codes[concat_ranges(starts, sizes)]).cast(
            pa.string()
        )
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(sizes), pa.int32()), words
        )
