"""Word shingle sets, MinHash signatures and locality-sensitive hashing (LSH) band buckets (Broder, 1997)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxtide.llm.blocks import to_list_array, sizes_to_offsets
from rxtide.llm.text import HASH_BASE, split_words

# Acceptable probability that the signature prefilter rejects a pair of sets exactly at the similarity threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding sets with a Jaccard similarity of at least ``percent`` percent.

    With the default 32 bands of 4 hashes, the probability that two sets share no bucket is 5e-6 at exactly 75%
    similarity and 5e-8 at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    seed: int = 42

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions for similar sets, given ``SIGNATURE_FALSE_NEGATIVE_RATE``."""
        n, threshold = self.n_hashes, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(
            cdf <= SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    def similar(self, intersection_size, size, other_size):
        """Check exact Jaccard similarity against the threshold. Accepts scalars, NumPy arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def summarize(self, texts: pa.Array) -> dict:
        """Return each text's shingle count, 128-bit shingle set digest, LSH bucket per band, and signature.

        The signature keeps one byte per hash (b-bit MinHash; Li and Koenig, 2010), which can only increase agreement.
        """
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        banded_signatures = signatures.reshape(
            len(shingle_sets), self.bands, self.band_size
        )
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for hash_idx in range(self.band_size):
            buckets = _mix_hashes(
                buckets * HASH_BASE + banded_signatures[:, :, hash_idx]
            )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": _rows(buckets.view(np.int64)),
            "signature": _rows(signatures.astype(np.int8)),
        }

    def list_shingles(self, texts: pa.Array) -> dict:
        shingle_sets = self.shingle_sets(texts)
        return {
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets(list(map(len, shingle_sets))),
            )
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Non-empty text with too few words is one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padded_hashes, offsets = words.spaced(words.hashes(), self.shingle_words)
        hashes = np.zeros_like(padded_hashes)
        for shift in range(self.shingle_words):
            hashes = hashes * HASH_BASE + np.roll(padded_hashes, -shift)
        hashes, shingle_sets = _mix_hashes(hashes), []
        for start, n_words in zip(offsets.tolist(), np.diff(words.bounds).tolist()):
            shingles = np.sort(
                hashes[
                    start : start
                    + max(n_words - self.shingle_words + 1, min(n_words, 1))
                ]
            )
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures using universal hashes ``(a * x + b) mod 2^32`` with odd ``a``. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        keys = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        multipliers, increments = np.random.RandomState(self.seed).randint(
            1 << 32, size=(2, self.n_hashes), dtype=np.uint32
        )
        min_hashes = np.zeros((len(shingle_sets), self.n_hashes), np.uint32)
        for hash_idx, (a, b) in enumerate(zip(multipliers | 1, increments)):
            min_hashes[sizes > 0, hash_idx] = np.minimum.reduceat(keys * a + b, starts)
        return min_hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * HASH_BASE


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
