"""Remove all occurrences of repeated byte strings using a suffix array.

A *window* is the ``length`` bytes starting at a position. Equal windows are adjacent in the suffix array, so comparing
adjacent prefixes finds them all. Sorting every suffix would shuffle on the order of a hundred bytes per input byte, so
two exact pruning steps run first. Both use *minimizers*: a window's minimizer is its long substring with the smallest
hash, so equal windows have the same one. Consecutive windows with the same minimizer form a *segment*.

- A segment with a unique minimizer cannot contain duplicate windows, so its suffixes are discarded.
- Identical segments are duplicates of each other. They are reduced to one representative, which needs sorting only if
  a different segment shares its minimizer.

The remaining suffixes are sorted by :mod:`~hourgrid.llm.suffix_sort`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, lit, pmod, xxhash64

from hourgrid.llm import arrays
from hourgrid.llm.matching import (
    find_matching_spans,
    merge_ranges,
    read_spans,
    records_to_spans,
    total_bytes,
    total_span_length,
)
from hourgrid.llm.packets import ShuffleConfig, make_records
from hourgrid.llm.suffix_sort import BLOCKS_SCHEMA, SuffixSorter, make_block_row
from hourgrid.llm.tables import hash_join_on_doc_id, document_bytes
from hourgrid.storage.scratch import Workspace, materialize

_SEGMENT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("content", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "u1"),
    ]
)
_WINDOW_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("prefix", "<i8")])

_SEGMENT_WINDOWS = 32
_FALSE_POSITIVE_BITS = 12
_PIECE_BITS = 16
_PIECE_WINDOWS = (1 << _PIECE_BITS) - _SEGMENT_WINDOWS


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shuffle_config: ShuffleConfig = ShuffleConfig()
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once, including its first occurrence.

    Occurrences may be in the same document and may overlap. Matches never cross document boundaries and are computed
    on the original input. Returns ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and the maximal removed
    ``spans`` (zero-based ``start``, exclusive ``end``). A span can end mid-character, so ``kept`` is binary.

    Null text is treated as empty, and text is never truncated. Rows with a null ``doc_id`` are dropped; for duplicate
    IDs, the lexicographically greatest text is used. Other columns are ignored. Empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("A repeat must hold at least one byte")
    docs = document_bytes(docs)
    estimated_segments = 2 * total_bytes(docs) // (_minimizer_window_size(length) + 1)
    scan = partial(
        _find_segments,
        length=length,
        key_bits=min(64, estimated_segments.bit_length() + _FALSE_POSITIVE_BITS),
    )
    with Workspace(docs.sparkSession, "suffix-dedup") as workspace:
        spans = workspace.store(
            find_matching_spans(
                docs,
                scan,
                _SEGMENT_DTYPE,
                partial(_resolve_segments, length=length),
                estimated_segments,
                shuffle_config,
            )
        )
        duplicate_windows = _find_repeated_windows(
            docs, spans.filter("marked"), length, shuffle_config, workspace
        )
        duplicate_spans = spans.filter("NOT marked").selectExpr(
            "doc_id", "inline(arrays_zip(starts, ends))"
        )
        duplicate_spans = duplicate_spans.union(
            duplicate_windows.select("doc_id", "start", col("start") + length)
        ).groupBy("doc_id")
        agg_exprs = (collect_list(name).alias(name) for name in ("starts", "ends"))
        duplicate_spans = materialize(duplicate_spans.agg(*agg_exprs), "repeats")

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, starts array<int>, ends array<int>"
    deduplicated = hash_join_on_doc_id(docs, duplicate_spans, "left").mapInArrow(
        _remove_byte_spans, schema
    )
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    return deduplicated.select(
        "doc_id", "kept", "n_bytes", "n_removed", spans.alias("spans")
    )


def _find_repeated_windows(
    docs: DataFrame,
    spans: DataFrame,
    length: int,
    shuffle_config: ShuffleConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of the duplicates among the windows that start within ``spans``."""
    router = shuffle_config.router(2 * total_span_length(spans, length - 1) // 3)
    regions = hash_join_on_doc_id(docs, spans).mapInArrow(
        partial(_extract_regions, length=length), "doc_id long, start int, text binary"
    )

    def to_block(group_regions: pa.Table) -> pa.Table:
        return pa.table(_concat_regions(group_regions, length))

    regions = regions.withColumn(
        "group", pmod(xxhash64("doc_id", "start"), lit(router.groups))
    )
    blocks = workspace.store(
        regions.groupBy("group").applyInArrow(to_block, BLOCKS_SCHEMA)
    )
    schema = "doc_id long, start int, repeated boolean, outer_prefix long"
    compared = workspace.store(
        SuffixSorter(router, workspace).visit_in_order(
            blocks, length, _WINDOW_DTYPE, _compare_adjacent, schema
        )
    )
    # The first and last suffixes of a bucket may match a suffix in an adjacent bucket.
    boundary_matches = (
        compared.filter("outer_prefix IS NOT NULL")
        .groupBy("outer_prefix")
        .count()
        .filter("count > 1")
    )
    return compared.filter("repeated").unionByName(
        compared.filter("NOT repeated").join(boundary_matches, "outer_prefix", "semi")
    )


def _minimizer_window_size(length: int) -> int:
    """Return the number of candidate substrings for a window's minimizer."""
    return min(_SEGMENT_WINDOWS, (length + 1) // 2)


class _PolynomialHasher:
    """Hash arbitrary ranges of a buffer of up to ``size`` bytes, using prefix sums computed in one pass."""

    def __init__(self, size: int):
        self._powers = np.cumprod(np.full(size + 1, arrays.GOLDEN_RATIO_64, np.uint64))
        self._inverses = np.cumprod(
            np.full(size + 1, pow(arrays.GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(
            data * self._powers[1 : len(data) + 1], include_initial=True
        )

    def between(
        self,
        prefix_sums: np.ndarray,
        starts: np.ndarray | slice,
        ends: np.ndarray | slice,
    ) -> np.ndarray:
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]


def _find_segments(slab: pa.RecordBatch, length: int, key_bits: int) -> np.ndarray:
    """Find all segments, scanning in pieces that fit in the CPU cache. Splitting a segment across pieces is safe."""
    data, byte_offsets = arrays.from_binary(slab["text"])
    sizes = np.diff(byte_offsets)
    window_counts = np.maximum(sizes - length + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    n_candidates = _minimizer_window_size(length)
    hasher = _PolynomialHasher(_PIECE_WINDOWS + length)
    parts = [np.empty(0, _SEGMENT_DTYPE)]

    for offset in range(0, len(data) - length + 1, _PIECE_WINDOWS):
        prefix_sums = hasher.sums(data[offset : offset + _PIECE_WINDOWS + length - 1])
        hashes = hasher.between(
            prefix_sums,
            slice(len(prefix_sums) - length + n_candidates - 1),
            slice(length - n_candidates + 1, None),
        )
        minimizers = hashes >> _PIECE_BITS << _PIECE_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step

        is_valid = is_window_start[offset : offset + len(minimizers)]
        boundaries = np.append(
            np.flatnonzero(arrays.changes(minimizers, is_valid)), len(minimizers)
        )
        starts = boundaries[:-1][is_valid[boundaries[:-1]]]
        counts = np.diff(boundaries)[is_valid[boundaries[:-1]]]
        row_indices = np.searchsorted(byte_offsets, offset + starts, "right") - 1
        parts.append(
            make_records(
                _SEGMENT_DTYPE,
                key=arrays.mix64(hashes[minimizers[starts] % (1 << _PIECE_BITS)])
                >> 64 - key_bits,
                content=arrays.mix64(
                    hasher.between(prefix_sums, starts, starts + counts + length - 1)
                )
                + counts.view("u8"),
                doc_id=slab["doc_id"].to_numpy()[row_indices],
                start=offset + starts - byte_offsets[row_indices],
                windows=counts,
            )
        )
    return np.concatenate(parts)


def _resolve_segments(
    segments: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching spans and one representative segment per minimizer.

    Unmarked spans cover the bytes of identical segments. Marked spans cover the window starts that need sorting.
    """
    order = np.argsort(segments["key"])
    has_unique_key = np.zeros(len(segments), bool)
    has_unique_key[order] = arrays.singleton_mask(
        arrays.changes(segments["key"][order])
    )
    matched = segments.compress(~has_unique_key)
    matched = matched.take(
        np.lexsort([matched[field] for field in ("start", "doc_id", "content", "key")])
    )

    is_new_content = arrays.changes(matched["key"], matched["content"])
    duplicates = matched.compress(~arrays.singleton_mask(is_new_content))
    distinct = matched.compress(is_new_content)
    is_new_key = arrays.changes(distinct["key"])
    candidates = distinct.compress(~arrays.singleton_mask(is_new_key))
    spans = [
        records_to_spans(duplicates, duplicates["windows"].astype(int) + length - 1),
        records_to_spans(candidates, candidates["windows"], True),
    ]
    return np.concatenate(spans), np.concatenate(
        [segments.compress(has_unique_key), distinct.compress(is_new_key)]
    )


def _extract_regions(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the windows that start in each span, splitting long spans into overlapping regions."""
    for chunk in arrays.iter_chunks(batches):
        data, byte_offsets = arrays.from_binary(chunk["text"])
        starts, ends, span_offsets = read_spans(chunk)
        span_indices = arrays.parent_indices(
            arrays.counts_to_offsets(
                region_counts := -((starts - ends) // _PIECE_WINDOWS)
            )
        )
        starts = starts[span_indices] + _PIECE_WINDOWS * arrays.concat_ranges(
            0, region_counts
        )
        sizes = np.minimum(ends[span_indices] - starts, _PIECE_WINDOWS) + length - 1
        row_indices = arrays.parent_indices(span_offsets)[span_indices]
        text = arrays.to_binary(
            data[arrays.concat_ranges(byte_offsets[row_indices] + starts, sizes)],
            arrays.counts_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts.astype(np.int32),
                "text": text,
            }
        )


def _concat_regions(regions: pa.Table, length: int) -> pa.RecordBatch:
    """Concatenate regions into one block. Windows never cross a region boundary, so no separator is needed."""
    data, byte_offsets = arrays.from_binary(regions["text"].combine_chunks())
    counts = np.diff(byte_offsets) - length + 1
    hasher = _PolynomialHasher(len(data))
    positions = arrays.concat_ranges(byte_offsets[:-1], counts)
    windows = make_records(
        _WINDOW_DTYPE,
        doc_id=np.repeat(regions["doc_id"].to_numpy(), counts),
        start=arrays.concat_ranges(regions["start"].to_numpy(), counts),
        prefix=hasher.between(hasher.sums(data), positions, positions + length).view(
            np.int64
        ),
    )
    return make_block_row(regions["group"][0].as_py(), data, positions, windows, length)


def _compare_adjacent(bucket: int, windows: np.ndarray) -> pa.RecordBatch:
    """Return the suffixes whose prefix hash matches an adjacent one, plus the bucket's first and last suffixes."""
    is_duplicate = ~arrays.singleton_mask(arrays.changes(windows["prefix"]))
    is_boundary = np.isin(np.arange(len(windows)), [0, len(windows) - 1])
    row_indices = np.flatnonzero(is_duplicate | is_boundary)
    return pa.record_batch(
        {
            "doc_id": windows["doc_id"][row_indices],
            "start": windows["start"][row_indices],
            "repeated": is_duplicate[row_indices],
            "outer_prefix": pa.array(
                windows["prefix"][row_indices], mask=~is_boundary[row_indices]
            ),
        }
    )


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        data, byte_offsets = arrays.from_binary(chunk["text"])
        starts, ends, span_offsets = read_spans(chunk)
        row_indices = arrays.parent_indices(span_offsets) << 32
        starts, ends = merge_ranges(row_indices + starts, row_indices + ends)
        row_indices = starts >> 32
        starts = starts.astype(np.int32)
        ends = ends.astype(np.int32)
        span_offsets = np.searchsorted(row_indices, np.arange(len(byte_offsets)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": arrays.remove_byte_ranges(
                    data,
                    byte_offsets,
                    byte_offsets[row_indices] + starts,
                    byte_offsets[row_indices] + ends,
                ),
                "n_bytes": np.diff(byte_offsets),
                "n_removed": arrays.row_sums(ends - starts, span_offsets),
                "starts": arrays.to_lists(starts, span_offsets),
                "ends": arrays.to_lists(ends, span_offsets),
            }
        )
