"""Compressed columns of integers, for rows that carry many of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, kind: str = "<i4") -> bytes:
    """Integers of one ``kind``, compressed with all low bytes first."""
    values = np.ascontiguousarray(values, kind)
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: str = "<i4") -> np.ndarray:
    """The ``n`` integers that ``pack`` was given."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * n, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
