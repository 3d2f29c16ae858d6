"""NumPy steps that run inside tasks, on a few megabytes of rows at a time.

Ragged data is a flat array plus ``bounds``: row ``i`` owns ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive groups of whole rows with about ``size`` bytes of text each."""
    before = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(*ends)
        for ends in pairwise(
            [*np.flatnonzero(changes(before // size)).tolist(), len(texts)]
        )
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"], size)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each of the ``starts``, concatenated."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before; the first always does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def singleton_mask(changed: np.ndarray) -> np.ndarray:
    """Which rows differ from both neighbours, given their :func:`changes`."""
    return changed & np.roll(changed, -1)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their bounds. Sorts ``values`` in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    first = changes(values, parent_indices(bounds))
    return values[first], counts_to_offsets(first)[bounds]


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Join the sets of linked elements. ``labels`` names the least element of each element's set, before and after."""
    labels = labels.copy()
    while (apart := labels[left] != labels[right]).any():
        left = labels[left[apart]]
        right = labels[right[apart]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((above := labels[labels]) != labels).any():
            labels = above
    return labels


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of number lists, and their bounds. A null list is empty."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def remove_byte_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The rows' bytes without the given ascending, disjoint ranges, each of which lies within one row."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return to_binary(
        data[kept],
        bounds - counts_to_offsets(ends - starts)[np.searchsorted(starts, bounds)],
    )


def find_runs(
    inside: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values within rows, and the rows' bounds among those runs."""
    continued = np.zeros(len(inside) + 1, bool)
    continued[1:-1] = inside[1:] & inside[:-1]
    continued[bounds] = False
    starts = np.flatnonzero(inside & ~continued[:-1])
    return (
        starts,
        np.flatnonzero(inside & ~continued[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def find_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`find_runs` of bytes other than ASCII white space."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """One of a family of independent hash functions."""
    return mix64(values + (seed + 1) * GOLDEN_RATIO_64 % 2**64)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, read eight at a time."""
    octets = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_octets(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (octets[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_octets(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    at = np.repeat(starts[long], more) + 8 * concat_ranges(1, more)
    hashes[long] += row_sums(
        hash_octets(at, np.repeat(ends[long], more) - at), counts_to_offsets(more)
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` elements from each position on, with zeros in place of those beyond the end."""
    combined = hashes.copy()
    for step in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)
