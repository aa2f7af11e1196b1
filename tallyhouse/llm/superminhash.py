"""SuperMinHash signatures of word shingles (Ertl, 2017) and LSH banding."""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN,
    TokenizedTexts,
    run_offsets,
    ragged_indices,
    mix_hash64,
)

# A signature value packs a rank into the high 32 bits and a random fraction into the low 32 bits.
FRACTION_BITS = np.uint64(32)
FRACTION_MASK = np.uint64(2**32 - 1)
EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    A text shorter than ``width`` words is a single shingle, and a text without words has none.
    """
    widths = np.minimum(words.counts, width)
    sizes = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx, positions = ragged_indices(sizes)
    shingles = words.run_hashes(words.bounds[text_idx] + positions, widths[text_idx])
    for start, stop in pairwise(run_offsets(sizes)):
        shingles[start:stop].sort()
    is_new = positions == 0
    is_new[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_new], np.bincount(text_idx[is_new], minlength=len(sizes))


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element
    permutes the slots and generates the candidate ``rank + fraction`` for the slot at each rank,
    and each slot keeps its minimum. One element rarely supplies the minimum for two slots, so
    estimates have lower variance than with independent hashes. The Fisher-Yates shuffles are
    vectorised across elements, and a set stops as soon as all its slots are filled, since later
    ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sizes), num_slots), EMPTY_SLOT)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = mix_hash64(elements + np.uint64(rank * GOLDEN % 2**64))
        step = ((bits >> FRACTION_BITS) * np.uint64(num_slots - rank)) >> FRACTION_BITS
        candidates = (np.uint64(rank) << FRACTION_BITS) | (bits & FRACTION_MASK)
        return rank + step.astype(np.int64), candidates

    def update_signatures(slot_idx: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Update the slot minima and return a mask of elements whose set still has empty slots."""
        np.minimum.at(
            signatures.reshape(-1), set_idx * num_slots + slot_idx, candidates
        )
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_idx]

    # Large sets finish after one step, so only store permutations for the elements of small sets.
    slot_idx, candidates = draw_candidates(0)
    is_active = update_signatures(slot_idx, candidates)
    elements, set_idx, slot_idx = (
        elements[is_active],
        set_idx[is_active],
        slot_idx[is_active],
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + slot_idx] = 0

    rank = 1
    while len(elements):
        swap_idx, candidates = draw_candidates(rank)
        slot_idx = permutations[offsets + swap_idx]
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        is_active = update_signatures(slot_idx, candidates)
        elements, set_idx, offsets = (
            elements[is_active],
            set_idx[is_active],
            offsets[is_active],
        )
        rank += 1
    return signatures


def rows_per_band(num_slots: int, threshold: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= ``miss_rate`` at ``threshold``."""
    valid_sizes = (
        r
        for r in range(1, num_slots + 1)
        if (1 - threshold**r) ** (num_slots // r) <= miss_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature band, salted by position so equal values in different bands differ."""
    num_bands = signatures.shape[1] // band_size
    slot_hashes = mix_hash64(
        signatures[:, : num_bands * band_size]
        + mix_hash64(np.arange(num_bands * band_size))
    )
    return slot_hashes.reshape(len(signatures), num_bands, band_size).sum(axis=2)
