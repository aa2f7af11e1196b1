"""Compressed serialisation of integer arrays, for tasks that store or shuffle many of them."""

import math

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, omitting unused high-order planes."""
    bits = 64 if values.min(initial=0) < 0 else int(values.max(initial=1)).bit_length()
    values, width = values.astype(np.min_scalar_type(2**bits - 1)), math.ceil(bits / 8)
    planes = np.concatenate([(values >> 8 * i).astype(np.uint8) for i in range(width)])
    return np.array([len(values), width], "<i8").tobytes() + pa.compress(
        planes, "zstd", True
    )


def downcast_packed(data: bytes) -> np.ndarray:
    """Decode packed integers into the smallest dtype that can hold them."""
    size, width = map(int, np.frombuffer(data, "<i8", 2))
    raw_bytes = pa.decompress(memoryview(data)[16:], size * width, "zstd", True)
    high_plane, *lower_planes = np.frombuffer(raw_bytes, np.uint8).reshape(width, size)[
        ::-1
    ]
    values = high_plane.astype(
        np.int64 if width > 4 else np.min_scalar_type(256**width - 1)
    )
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values


def unpacked(data: bytes) -> np.ndarray:
    return downcast_packed(data).astype(np.int64, copy=False)
