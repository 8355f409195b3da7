"""Arrays of numbers as binary values of a row."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first. Small or sorted numbers compress well like this."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of `packed`."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def joined(lists: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    return np.concatenate([np.empty(0, kind), *(unpacked(data, kind) for data in lists)])


def packed_counts(values: np.ndarray) -> bytes:
    """Numbers from 0 on like `packed`, without the highest bytes where all of them have 0.

    So a list of small numbers is short also before it is compressed, in the memory of every step.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def joined_counts(lists: Iterable[bytes]) -> np.ndarray:
    """The numbers of several lists of `packed_counts`, one after the other."""
    parts = [np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1) for data in lists]
    values = np.zeros((sum(part.shape[1] for part in parts), 8), np.uint8)
    end = 0
    for part in parts:
        start, end = end, end + part.shape[1]
        values[start:end, : len(part)] = part.T
    return values.view(np.int64).ravel()
