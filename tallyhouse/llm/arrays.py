"""NumPy tokenization and hashing helpers for operators that process Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task processes about this much text at a time, which bounds its memory use.
SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_ONE = 0xBF58476D1CE4E5B9
MIX_TWO = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mix, in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, MIX_ONE), (27, MIX_TWO)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - run_offsets(lengths)[run_idx]


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, and the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An ``array<bigint>`` column with the values between each two bounds."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int64))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists count as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(), lengths


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``SLICE_BYTES`` of ``text``, excluding each slice's first row."""
    for batch in batches:
        end_offsets = run_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[1:]
        for start, stop in pairwise(run_bounds(end_offsets // SLICE_BYTES)):
            yield batch.slice(start, stop - start)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and has the 64-bit hash ``hashes[i]``. Text ``t`` has
    ``counts[t]`` words starting at index ``bounds[t]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if fold_case else data
        self.text_starts = run_offsets([len(text) + 1 for text in encoded]) + 1

        self.octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.octets == 0x20) | (
            self.octets - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self._word_hashes()

    def _word_hashes(self) -> np.ndarray:
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))

        def hash_chunk(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            """Hash up to eight bytes together with their distance from the end of the word."""
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            return mix_hash64(
                mix_hash64(uint64_view[offsets] << excess_bits)
                + remaining_bytes.astype(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        run_idx, chunk_idx = ragged_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of each ``width``-word window within a text."""
        return ragged_indices(np.maximum(self.counts - width + 1, 0))

    def run_hashes(
        self, start_idx: np.ndarray, width, base: int = MIX_ONE
    ) -> np.ndarray:
        """Hash the ``width`` words from each ``start_idx``. Each odd base gives a different hash."""

        def compute_powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), factor, np.uint64))

        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * compute_powers(base), out=prefix_sums[1:])
        return mix_hash64(
            (prefix_sums[start_idx + width] - prefix_sums[start_idx])
            * compute_powers(pow(base, -1, 2**64))[start_idx]
        )
