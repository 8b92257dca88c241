"""Batched computation of exact intersection sizes, optimized for heavily overlapping sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rxtide.llm.blocks import sizes_to_offsets

# An item is common if it occurs in more than this fraction of targets. This also bounds matrix size by total set size.
COMMON_ITEM_FRACTION = 1 / 16
MIN_COMMON_COUNT = 16
PROBE_BATCH_SIZE = 64


def count_overlaps(
    sets: pa.ListArray, probes: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each probe's intersection size with every target. ``probes`` and ``targets`` are indices into ``sets``.

    Common items, such as template boilerplate, are counted by multiplying indicator matrices. Rare items are looked up
    in an inverted index, so their cost is proportional to the number of matches.
    """
    encoded = sets.flatten().dictionary_encode()
    items = np.split(
        encoded.indices.to_numpy(),
        sizes_to_offsets(sets.value_lengths().to_numpy())[1:-1],
    )
    target_items = np.concatenate(
        [np.zeros(0, np.int32), *(items[target] for target in targets)]
    )
    target_ids = np.repeat(
        np.arange(len(targets)), [len(items[target]) for target in targets]
    )
    counts = np.bincount(target_items, minlength=len(encoded.dictionary))
    postings = target_ids[np.argsort(target_items)]
    starts = sizes_to_offsets(counts)

    is_common = counts > max(MIN_COMMON_COUNT, COMMON_ITEM_FRACTION * len(targets))
    item_to_row = np.cumsum(is_common) - 1
    in_matrix = is_common[target_items]
    target_matrix = np.zeros((np.count_nonzero(is_common), len(targets)), np.float32)
    target_matrix[item_to_row[target_items[in_matrix]], target_ids[in_matrix]] = 1

    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = [
            items[probe]
            for probe in probes[batch_start : batch_start + PROBE_BATCH_SIZE]
        ]
        probe_matrix = np.zeros((len(batch), len(target_matrix)), np.float32)
        for row, probe_items in zip(probe_matrix, batch):
            row[item_to_row[probe_items[is_common[probe_items]]]] = 1
        for probe_items, common_overlaps in zip(batch, probe_matrix @ target_matrix):
            rare_items = probe_items[~is_common[probe_items]]
            offsets = sizes_to_offsets(counts[rare_items])
            posting_indices = np.arange(offsets[-1]) + np.repeat(
                starts[rare_items] - offsets[:-1], counts[rare_items]
            )
            yield common_overlaps.astype(np.int64) + np.bincount(
                postings[posting_indices], minlength=len(targets)
            )
