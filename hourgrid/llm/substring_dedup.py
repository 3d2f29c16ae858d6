"""Deduplicate repeated word sequences using fixed-size blocks as anchors, keeping the first occurrence.

Each text is split into non-overlapping blocks of half a window, so every window contains at least one full block.

1. **Index and probe.** Index the blocks, then probe the index with the block-sized n-gram at every word. Both sides
   of a match are *anchors*. Probes carry only a short hash; false positives cost time but do not affect correctness.
2. **Extend.** Extend each anchor to every window that contains it. Among equal windows, all but the earliest are
   duplicates. Windows are grouped by a 96-bit fingerprint rather than compared pairwise, since a block with ``n``
   occurrences in different contexts has ``n * n`` candidate pairs, any of which may extend to a full match.
3. **Merge.** Merge overlapping duplicates into maximal spans and remove them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col

from hourgrid.llm import arrays
from hourgrid.llm.matching import (
    find_matching_spans,
    read_spans,
    records_to_spans,
    total_bytes,
    total_span_length,
)
from hourgrid.llm.packets import ShuffleConfig, make_records
from hourgrid.llm.tables import hash_join_on_doc_id, document_bytes
from hourgrid.storage.scratch import materialize, staged

_PROBE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("indexed", "?")]
)
_EXTENSION_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u4"), ("doc_id", "<i8"), ("start", "<i4")]
)

_BYTES_PER_WORD = 6
_HOT_KEY_THRESHOLD = 8
_FALSE_POSITIVE_BITS = 10  # keeps the false positive rate below 1 in 2 ** 10 probes


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shuffle_config: ShuffleConfig = ShuffleConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on ASCII whitespace and compared without
    normalisation. Matches are computed on the original input, so the first occurrence of a passage is kept.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed`` and the
    ``spans`` of removed words (zero-based ``start``, exclusive ``end``).

    Null text is treated as empty, and text is never truncated. Rows with a null ``doc_id`` are dropped; for duplicate
    IDs, the lexicographically greatest text is used. Other columns are ignored. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    docs = document_bytes(docs)
    block = (window + 1) // 2
    estimated_words = total_bytes(docs) // _BYTES_PER_WORD
    probe = partial(
        _build_probes,
        block=block,
        key_bits=min(64, estimated_words.bit_length() + _FALSE_POSITIVE_BITS),
    )
    extend = partial(_extend_anchors, block=block, window=window)

    with staged(
        find_matching_spans(
            docs, probe, _PROBE_DTYPE, _resolve_probes, estimated_words, shuffle_config
        ),
        "anchors",
    ) as anchors:
        n_extensions = total_span_length(anchors, window - block)
        anchored_docs = hash_join_on_doc_id(docs, anchors)
        resolve = partial(_resolve_duplicate_windows, window=window)
        duplicate_spans = materialize(
            find_matching_spans(
                anchored_docs,
                extend,
                _EXTENSION_DTYPE,
                resolve,
                n_extensions,
                shuffle_config,
            ),
            "repeats",
        )

    schema = "doc_id long, text binary, n_words long, n_removed long, starts array<int>, ends array<int>"
    deduplicated = hash_join_on_doc_id(docs, duplicate_spans, "left").mapInArrow(
        _remove_word_spans, schema
    )
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    return deduplicated.select(
        "doc_id",
        col("text").cast("string"),
        "n_words",
        "n_removed",
        spans.alias("spans"),
    )


def _block_hashes(slab: pa.RecordBatch, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``block``-word n-gram starting at each word, and the word offsets of the documents."""
    data, byte_offsets = arrays.from_binary(slab["text"])
    starts, ends, word_offsets = arrays.find_words(data, byte_offsets)
    return (
        arrays.hash_ngrams(arrays.hash_ranges(data, starts, ends), block),
        word_offsets,
    )


def _build_probes(slab: pa.RecordBatch, block: int, key_bits: int) -> np.ndarray:
    hashes, word_offsets = _block_hashes(slab, block)
    counts = np.maximum(np.diff(word_offsets) - block + 1, 0)
    starts = arrays.concat_ranges(0, counts).astype(np.int32)
    return make_records(
        _PROBE_DTYPE,
        key=hashes[arrays.concat_ranges(word_offsets[:-1], counts)] >> 64 - key_bits,
        doc_id=np.repeat(slab["doc_id"].to_numpy(), counts),
        start=starts,
        indexed=starts // block * block == starts,
    )


def _resolve_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor spans and the probes to forward: one per matched key, plus all unmatched probes.

    A hot key counts as a match even if its indexed block has not been seen yet, so it also collapses to one probe.
    """
    order = np.argsort(probes["key"])
    is_first = arrays.changes(probes["key"][order])
    order = order[~arrays.singleton_mask(is_first)]
    is_first = is_first[~arrays.singleton_mask(is_first)]
    group_ids = np.cumsum(is_first) - 1
    has_block = np.bincount(group_ids, probes["indexed"][order]) > 0
    is_match = (has_block | (np.bincount(group_ids) > _HOT_KEY_THRESHOLD))[group_ids]

    probes["indexed"][order[is_first]] = has_block
    forward_mask = np.ones(len(probes), bool)
    forward_mask[order[is_match & ~is_first]] = False
    return records_to_spans(probes.take(order[is_match]), 1), probes.compress(
        forward_mask
    )


def _extend_anchors(slab: pa.RecordBatch, block: int, window: int) -> np.ndarray:
    """Fingerprint every window that contains an anchor by its first and last blocks, which together cover it."""
    hashes, word_offsets = _block_hashes(slab, block)
    starts, ends, span_offsets = read_spans(slab)
    row_indices = arrays.parent_indices(span_offsets)
    first_starts = np.maximum(starts - (window - block), 0)
    counts = np.maximum(
        np.minimum(ends, np.diff(word_offsets)[row_indices] - window + 1)
        - first_starts,
        0,
    )
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[
        arrays.concat_ranges(word_offsets[row_indices] + first_starts, counts)
    ] = True
    positions = np.flatnonzero(is_candidate)
    row_indices = np.searchsorted(word_offsets, positions, "right") - 1
    return make_records(
        _EXTENSION_DTYPE,
        key=arrays.mix64(hashes[positions]) + hashes[positions + window - block],
        check=hashes[positions] >> 32,
        doc_id=slab["doc_id"].to_numpy()[row_indices],
        start=positions - word_offsets[row_indices],
    )


def _resolve_duplicate_windows(
    extensions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans of duplicate windows, and the first occurrence of each distinct window."""
    ordered = extensions.take(
        np.lexsort([extensions[field] for field in ("start", "doc_id", "check", "key")])
    )
    is_first = arrays.changes(ordered["key"], ordered["check"])
    return records_to_spans(ordered.compress(~is_first), window), ordered.compress(
        is_first
    )


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each word span along with its trailing whitespace."""
    for chunk in arrays.iter_chunks(batches):
        data, byte_offsets = arrays.from_binary(chunk["text"])
        word_starts, _, word_offsets = arrays.find_words(data, byte_offsets)
        word_starts = np.append(word_starts, len(data))
        starts, ends, span_offsets = read_spans(chunk)
        row_indices = arrays.parent_indices(span_offsets)
        byte_starts = word_starts[word_offsets[row_indices] + starts]
        byte_ends = np.minimum(
            word_starts[word_offsets[row_indices] + ends], byte_offsets[row_indices + 1]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": arrays.remove_byte_ranges(
                    data, byte_offsets, byte_starts, byte_ends
                ),
                "n_words": np.diff(word_offsets),
                "n_removed": arrays.row_sums(ends - starts, span_offsets),
                "starts": arrays.to_lists(starts, span_offsets),
                "ends": arrays.to_lists(ends, span_offsets),
            }
        )
