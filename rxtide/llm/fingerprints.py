"""Compact MinHash fingerprints for estimating text similarity without the original texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes every shingle once, assigns the hashes to bins and keeps each
bin's minimum. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own
fixed random probe sequence. Only the lowest bits of each bin are stored, and the estimate is corrected for random
collisions (Li and Koenig, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, clamp_non_negative
from rxtide.llm.blocks import (
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from rxtide.llm.text import HASH_BASE, split_words

WORD_BITS = 64
MAX_BINS = 2048
# The shifts and multipliers of the SplitMix64 finalizer.
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Fingerprinter:
    """Computes b-bit MinHash fingerprints with ``bins`` bins and ``bits`` bits per bin.

    Only fingerprints with the same settings are comparable. The defaults use 128 bytes per text and estimate
    similarity with a standard error of about 0.03. For texts with few shingles, bin collisions occasionally cause much
    larger errors.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or not 0 < self.bins <= MAX_BINS
            or self.bins * self.bits % WORD_BITS
        ):
            raise ValueError(
                f"Take 1, 2, 4, 8 or 16 bits of up to {MAX_BINS} bins, a multiple of {WORD_BITS} in all."
            )

    def kernel(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that computes the fingerprint of each text in a block as a list of 64-bit words."""
        first_visits = self.first_visits()

        def compute_fingerprints(texts: pa.Array) -> pa.ListArray:
            words = self.pack(self.densify(*self.bin_minima(texts), first_visits))
            return to_list_array(
                words.view(np.int64).ravel(), np.arange(len(texts) + 1) * words.shape[1]
            )

        return compute_fingerprints

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's hash and text index. A text with too few words, or none, produces one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padded_hashes, offsets = words.spaced(words.hashes(), self.shingle_words)
        shingle_counts = np.maximum(np.diff(words.bounds) - self.shingle_words + 1, 1)
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        starts = (
            np.arange(len(text_indices))
            + (offsets - sizes_to_offsets(shingle_counts))[text_indices]
        )
        hashes = np.full(len(text_indices), self.seed, np.uint64)
        for word_index in range(self.shingle_words):
            hashes = hashes * HASH_BASE + padded_hashes[starts + word_index]
        return _mix_hashes(hashes), text_indices

    def bin_minima(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum hash per text and bin, and a mask of non-empty bins. Hashes are binned by high bits."""
        hashes, text_indices = self.shingle_hashes(texts)
        flat_indices = text_indices * self.bins + self.bin_of(hashes)
        minima = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(minima, flat_indices, hashes)
        is_filled = np.zeros(len(minima), bool)
        is_filled[flat_indices] = True
        return minima.reshape(-1, self.bins), is_filled.reshape(-1, self.bins)

    def densify(
        self, minima: np.ndarray, is_filled: np.ndarray, first_visits: np.ndarray
    ) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Copied values are rehashed with the destination bin index. Otherwise, a low-bit collision among the few values
        of two short, unrelated texts could make most of their fingerprints match.
        """
        bins = np.arange(self.bins, dtype=np.uint64)
        attempts = np.array(
            [first_visits[row_mask].min(axis=0) for row_mask in is_filled]
        )
        probed_minima = np.take_along_axis(minima, self.probe(bins, attempts), axis=1)
        return np.where(is_filled, minima, _mix_hashes(probed_minima + bins))

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack the low bits of consecutive bins into 64-bit words, starting at the least significant bit."""
        shifts = np.arange(0, WORD_BITS, self.bits, dtype=np.uint64)
        low_bits = (values & ((1 << self.bits) - 1)).reshape(
            len(values), -1, len(shifts)
        )
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).astype(np.intp)

    def probe(self, bins: np.ndarray, attempts: np.ndarray | int) -> np.ndarray:
        """Return each bin's probe target for the given 1-based attempt. All texts share the same probe sequences."""
        return self.bin_of(_mix_hashes((bins << 32 | attempts) * HASH_BASE + self.seed))

    def first_visits(self) -> np.ndarray:
        """Build a lookup table where entry ``[i, j]`` is the first attempt at which bin ``j`` probes bin ``i``.

        This avoids hundreds of probes per bin when densifying short texts.
        """
        bins = np.arange(self.bins, dtype=np.uint64)
        visits = np.zeros((self.bins, self.bins), np.uint32)
        n_unvisited = self.bins**2
        for attempt in count(1):
            probed_bins = self.probe(bins, attempt)
            is_new = visits[probed_bins, bins] == 0
            visits[probed_bins[is_new], bins[is_new]] = attempt
            n_unvisited -= np.count_nonzero(is_new)
            if not n_unvisited:
                return visits

    def likeness(self, left: ColumnLike, right: ColumnLike) -> Column:
        """Estimate shingle Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = (
            np.uint64(sum(1 << shift for shift in range(0, WORD_BITS, self.bits)))
            .view(np.int64)
            .item()
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for exponent in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << exponent)
                )
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return clamp_non_negative(1 - n_mismatches / (self.bins * (1 - 0.5**self.bits)))


def with_fingerprint(
    docs_df: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as column ``name``, an array of 64-bit words, without a shuffle.

    The fingerprint depends only on the set of word shingles after ASCII lowercasing, so identical texts and duplicate
    rows get the same value. Null texts, empty texts and texts with no words share one fingerprint, dissimilar to all
    others. An existing column with the same name is replaced. Empty input produces empty output.
    """
    compute_fingerprints = fingerprinter.kernel()
    return with_kernel_columns(
        docs_df,
        sanitize_text(text_col),
        lambda texts: {name: compute_fingerprints(texts)},
        f"`{name}` array<bigint>",
    )


def fingerprint_to_hex(fingerprint: ColumnLike) -> Column:
    """Encode a fingerprint as a lowercase hex string, with 16 digits per word."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for shift, multiplier in MIXING_STEPS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes
