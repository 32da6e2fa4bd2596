"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(end_offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split items into (offset, length) slices by ``end_offsets``. Each fits in ``size``, excluding its first item."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(end_offsets),
    ]
    return (
        (start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (offset, length) slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_size(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64),
        max_bytes,
    )


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` delimited by ``offsets``, without copying the data."""
    if int(offsets[-1]) * data.itemsize >= 1 << 31:
        raise OverflowError("An array of binary values holds less than 2 GiB.")
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the edges (``src``, ``dst``) into ``roots`` in place, mapping each node to its component's smallest ID."""
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
