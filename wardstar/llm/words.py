"""Vectorised tokenisation and shingling of text batches into flat arrays of 64-bit hashes."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

# The base of the Karp-Rabin polynomial: 2^64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Ragged:
    """A ragged array in which text ``n`` has the values ``values[bounds[n] : bounds[n + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds
        self.sizes = np.diff(bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return each value's position within its text."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` fits within its text."""
        return np.repeat(self.bounds[1:] - width, self.sizes) >= np.arange(
            len(self.values)
        )

    def select(self, mask: np.ndarray, values: np.ndarray | None = None) -> "Ragged":
        """Filter this array's values, or other ``values`` with the same layout, by ``mask``."""
        indices = np.flatnonzero(mask)
        values = self.values if values is None else values
        return Ragged(values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, casting hashes to signed integers for Spark."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.astype(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def to_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def from_bytes(
    values: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Wrap the ``values`` buffer as an Arrow string or binary array, split at ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def hash_words(texts: pa.Array) -> Ragged:
    """Split texts on ASCII whitespace and hash each word.

    Most words are fully covered by their first and last eight bytes, which are read as integers.
    """
    text_bytes = to_bytes(texts)
    starts, ends = _find_word_offsets(text_bytes)
    data = text_bytes.values.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(text_bytes.values), "<u8", data, strides=1)
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = _mix((uint64_view[starts] << excess_bits) + lengths * _HASH_BASE)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = _mix(
        hashes[over_8_bytes] + uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(
        starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
    )
    digests = (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans)
    hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
    return Ragged(hashes, np.searchsorted(starts, text_bytes.bounds))


def _find_word_offsets(text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. Words never cross text boundaries."""
    data = text_bytes.values
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_follows = np.append(in_word, False)
    word_precedes = np.append(False, in_word)
    is_boundary = word_follows != word_precedes
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary & word_follows), np.flatnonzero(
        is_boundary & word_precedes
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_coverage_mask(words: Ragged, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the ``width`` words starting at each position.

    A hash is only valid where the window fits within its text.
    """
    hashes = words.values.copy()
    for offset in range(1, width):
        hashes *= _HASH_BASE
        hashes[:-offset] += words.values[offset:]
    return hashes


def covered(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words in any window of ``width`` whose start is in ``start_mask``."""
    is_covered = start_mask.copy()
    for offset in range(1, width):
        is_covered[offset:] |= start_mask[:-offset]
    return is_covered


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each shingle of ``width`` lowercased words. Shorter texts are padded to one shingle."""
    words = hash_words(pc.utf8_lower(texts))
    sizes = np.maximum(words.sizes, width)
    pad_indices = np.repeat(words.bounds[1:], sizes - words.sizes)
    padded = Ragged(np.insert(words.values, pad_indices, 1), sizes_to_offsets(sizes))
    return padded.select(padded.fits(width), window_coverage_mask(padded, width))
