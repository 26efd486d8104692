"""Moving between Arrow and numpy inside a task, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of an array of lists, and the offsets of the lists. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def concat_lists_by_group(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """One list for each group of consecutive lists."""
    elements, offsets = flatten_lists(lists)
    return build_list_array(elements, offsets[group_offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items that stay below ``limit`` but for their last item."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes in ``column``. No row is cut."""
    held, held_bytes = [], 0
    for batch in batches:
        # The charge per row keeps a run of empty texts from piling up.
        sizes = pc.binary_length(batch[column]).to_numpy() + 16
        for part in slice_by_size(sizes, max(1, limit // 8)):
            held.append(batch[part])
            held_bytes += int(sizes[part].sum())
            if held_bytes >= limit:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def decoded(texts: pa.Array) -> Iterator[str]:
    """The values of a binary array as strings, one at a time. Broken UTF-8 becomes U+FFFD."""
    return (text.as_py().decode("utf-8", "replace") for text in texts)
