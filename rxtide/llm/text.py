"""Convert a block of texts to NumPy arrays of bytes, characters, words or lines. The texts must not be null."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxtide.llm.blocks import sizes_to_offsets

WHITE_SPACE = " \t\n\v\f\r"
SPACE = ord(" ")
# 2^64 divided by the golden ratio: the odd multiplier used by all polynomial hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """A block's words or lines in order, dictionary-encoded as ``codes`` into the block's ``vocabulary``.

    ``owners`` holds the index of each token's text. Text ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    owners: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each token in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-token ``values`` with ``padding`` zeros after each text. Return the array and its text offsets."""
        offsets = self.bounds + padding * np.arange(len(self.bounds))
        padded = np.zeros((offsets[-1], *values.shape[1:]), values.dtype)
        padded[np.arange(len(values)) + padding * self.owners] = values
        return padded, offsets


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    return _build_tokens(parts, pc.binary_length(parts.flatten()))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts on line feeds and drop blank lines. The remaining lines are not trimmed."""
    parts = pc.split_pattern(texts, "\n")
    return _build_tokens(
        parts, pc.binary_length(pc.ascii_ltrim(parts.flatten(), WHITE_SPACE))
    )


def as_strings(texts: pa.Array) -> list:
    """Convert the array to a Python list. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_strings(texts.cast(pa.large_binary()))),
        np.uint64,
        len(texts),
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the text offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``to_bytes``. ``data_type`` must be Arrow's large string or large binary type."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum values between consecutive offsets, the last of which must be ``len(values)``. Empty segments sum to 0."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points with Unicode letters and marks lowercased, and the text offsets into them.

    All other characters are replaced with spaces, and a space is appended to each text.
    """
    code_points = np.frombuffer(
        " ".join([*as_strings(texts), ""]).encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points)
    translation_table = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    return translation_table[code_points], sizes_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def _build_tokens(parts: pa.ListArray, content_lengths: pa.Array) -> Tokens:
    """Dictionary-encode the items of ``parts`` whose content length is nonzero."""
    non_empty = pc.greater(content_lengths, 0)
    encoded = parts.flatten().filter(non_empty).dictionary_encode()
    text_indices = parts.value_parent_indices().filter(non_empty).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(parts) + 1))
    return Tokens(encoded.indices.to_numpy(), encoded.dictionary, text_indices, offsets)
