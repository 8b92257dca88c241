"""Plan sequence packing from a chunk length histogram, following Krell et al., "Efficient Sequence Packing" (2021).

Running time and plan size depend only on the sequence length, not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Repeat counts are rounded anyway, so the solver stops once no pattern would gain this fraction of a sequence.
TOLERANCE = 0.05
STRIP_ROWS = 32


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``parts`` lists its (chunk length, chunk count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot per chunk.

    ``histogram[n]`` is the number of chunks of length n, for n up to the sequence capacity. All patterns of up to three
    chunks that exactly fill a sequence are enumerated, and their repeat counts are fitted to the histogram by
    non-negative least squares. The counts are rounded down and capped by the available chunks. Remaining chunks are
    packed with best-fit decreasing.
    """
    remaining = histogram.copy()
    patterns = enumerate_full_patterns(histogram)
    fitted = fit_repeat_counts(patterns, histogram)
    plan = []
    for index in np.flatnonzero(fitted >= 1 - TOLERANCE):
        parts = Counter(length for length in patterns[:, index].tolist() if length)
        repeats = int(
            min(
                fitted[index] + TOLERANCE,
                *(remaining[length] // copies for length, copies in parts.items()),
            )
        )
        if repeats:
            remaining[list(parts)] -= repeats * np.array(list(parts.values()))
            plan.append(PackingPattern(tuple(parts.items()), repeats))
    return [*plan, *best_fit_decreasing(remaining)]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the capacity.

    Each column is one pattern, sorted in descending order and padded with zeros.
    """
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_present)
    patterns = [np.zeros((3, 0), np.int64)]
    for first in lengths[:0:-1]:
        third = capacity - first - lengths
        is_valid = (
            (lengths <= first)
            & (third <= lengths)
            & (third >= 0)
            & is_present[np.maximum(third, 0)]
        )
        patterns.append(
            np.stack(
                [np.full(is_valid.sum(), first), lengths[is_valid], third[is_valid]]
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares (Lawson and Hanson, 1974).

    Squared errors are weighted by chunk length, since short chunks are the easiest to pack later.
    """
    weights = np.linspace(0, 1, len(histogram))
    norms = np.sqrt(
        sum(weights[row] * (patterns == row).sum(axis=0) for row in patterns)
    )
    basis = _ActiveSetBasis(patterns, weights, histogram)
    repeats = np.zeros(0)
    error = np.inf
    while patterns.size:
        residual = histogram - np.bincount(
            patterns[:, basis.members].ravel(), np.tile(repeats, 3), len(histogram)
        )
        gains = (weights * residual)[patterns].sum(axis=0) / norms
        best = int(gains.argmax())
        prev_error = error
        error = weights @ residual**2
        if gains[best] < TOLERANCE or error >= prev_error or not basis.add(best):
            break
        repeats = np.append(repeats, 0.0)
        # Step towards the unconstrained solution, removing each pattern whose count reaches 0.
        while (negative := np.flatnonzero((solution := basis.solve()) < 0)).size:
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            leaving_index = negative[steps.argmin()]
            repeats = basis.remove(
                leaving_index,
                np.maximum(repeats + steps.min() * (solution - repeats), 0),
            )
        repeats = solution
    fitted = np.zeros(patterns.shape[1])
    fitted[basis.members] = repeats
    return fitted


def best_fit_decreasing(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack chunks, longest first, into the fullest sequence they fit in. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(
        list, {capacity: [PackingPattern((), int(histogram.sum()))]}
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining, free_space = int(histogram[length]), length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            parts, repeats = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            remaining -= n_filled * copies
            by_free_space[free_space - copies * length].append(
                PackingPattern((*parts, (length, copies)), n_filled)
            )
            if n_filled < repeats:
                by_free_space[free_space].append(
                    PackingPattern(parts, repeats - n_filled)
                )
    return (
        pattern
        for free_space in range(capacity)
        for pattern in by_free_space[free_space]
    )


class _ActiveSetBasis:
    """Tracks the patterns with unconstrained counts and maintains their inverse Gram matrix with rank-one updates."""

    def __init__(
        self, patterns: np.ndarray, weights: np.ndarray, histogram: np.ndarray
    ):
        self.members = np.zeros(0, np.int64)
        self._patterns, self._weights = patterns, weights
        self._targets = (weights * histogram)[patterns].sum(axis=0)
        self._space = np.zeros((np.count_nonzero(histogram) + 1,) * 2)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def solve(self) -> np.ndarray:
        return self._inverse @ self._targets[self.members]

    def add(self, pattern_index: int) -> bool:
        """Add a pattern to the basis, or return False if it is a linear combination of the current members."""
        length_counts = np.bincount(
            self._patterns[:, pattern_index], minlength=len(self._weights)
        )
        inner_products = (length_counts * self._weights)[
            self._patterns[:, self.members]
        ].sum(axis=0)
        nonzero = np.flatnonzero(inner_products)
        coefficients = inner_products[nonzero] @ self._inverse[nonzero]
        schur_complement = (
            length_counts**2 @ self._weights - inner_products @ coefficients
        )
        if schur_complement < 1e-9:
            return False
        self.members = np.append(self.members, pattern_index)
        self._inverse[-1] = self._inverse[:, -1] = 0
        self._update(np.append(coefficients, -1.0), schur_complement)
        return True

    def remove(self, index: int, values: np.ndarray) -> np.ndarray:
        """Remove a member by moving the last one to ``index``. Return the per-member ``values`` updated to match."""
        inverse = self._inverse
        self._update(inverse[index].copy(), -inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        self.members[index], values[index] = self.members[-1], values[-1]
        self.members = self.members[:-1]
        return values[:-1]

    def _update(self, direction: np.ndarray, scale: float) -> None:
        """Apply a rank-one update to the inverse, in row blocks that fit in the CPU cache."""
        inverse, scaled = self._inverse, direction / scale
        for start in range(0, len(direction), STRIP_ROWS):
            inverse[start : start + STRIP_ROWS] += (
                direction[start : start + STRIP_ROWS, None] * scaled
            )
