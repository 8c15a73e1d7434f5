"""Texts as flat byte arrays, and columns packed for a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def number_at(data: np.ndarray, kind: str) -> np.ndarray:
    """The number of type ``kind`` that starts at each byte."""
    width = np.dtype(kind).itemsize
    return np.ndarray((max(len(data) - width + 1, 0),), kind, data, strides=(1,))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column and where each value begins, with the end as a last place."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def cut(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as a binary column."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(ends[-1], np.uint8)
    for n in range(0, len(starts), 1 << 14):
        low, high = ends[n], ends[min(n + (1 << 14), len(starts))]
        at = np.repeat(starts[n:n + (1 << 14)] - (ends[n:-1][:1 << 14] - low), sizes[n:n + (1 << 14)])
        out[low:high] = data[at + np.arange(high - low)]
    return binary(out, sizes)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes of ``text`` each; a longer text is one run."""
    column = batch["text"]
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset + 1:column.offset + len(column) + 1]
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(column)]):
        yield batch.slice(low, high - low)


class Packing:
    """Columns of whole numbers beside one column of bytes, packed as one compressed value.

    ``sample`` is text like that to be packed; it lets short values compress
    nearly as well as long ones.  Packing and unpacking need the same one.
    A lower ``level`` packs faster and less tightly.
    """

    def __init__(self, sample: bytes = b"", level: int = 5):
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(sample) > 8 else None
        self._pack, self._unpack = zstandard.ZstdCompressor(level=level, dict_data=known), zstandard.ZstdDecompressor(dict_data=known)

    def pack(self, numbers: list[np.ndarray], texts: pa.Array | None = None) -> bytes:
        """``numbers`` are as long as ``texts``, whose sizes are added as a last column."""
        data, offsets = bytes_of(texts) if texts is not None else (np.zeros(0, np.uint8), np.zeros(len(numbers[0]) + 1, np.int64))
        columns = np.stack([*numbers, np.diff(offsets)]).astype("<i8")
        planes = np.moveaxis(columns.view(np.uint8).reshape(*columns.shape, 8), 2, 1)  # bytes of equal weight side by side
        return self._pack.compress(np.array(columns.shape, "<i8").tobytes() + planes.tobytes() + data.tobytes())

    def unpack(self, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """``(numbers, data)``: the rows of numbers, sizes last, and all texts in a row."""
        raw = self._unpack.decompress(packed)
        width, size = np.frombuffer(raw, "<i8", 2)
        planes = np.frombuffer(raw, np.uint8, width * size * 8, 16).reshape(width, 8, size)
        return np.array(np.moveaxis(planes, 1, 2), order="C").view("<i8")[..., 0], np.frombuffer(raw, np.uint8, offset=16 + width * size * 8)


def binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Texts of the given sizes that stand in ``data`` one after the other."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
