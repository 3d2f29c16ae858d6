"""Tests for suffix sorting and byte-level deduplication against a pure-Python reference implementation."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourgrid.llm import queries
from hourgrid.llm.packets import ShuffleConfig, Router
from hourgrid.llm.suffix_dedup import remove_repeated_bytes
from hourgrid.llm.suffix_sort import SuffixSorter, make_block_row
from hourgrid.storage.scratch import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    generate_text,
    find_flagged_spans,
    read_texts,
    add_duplicate_and_null_rows,
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[dict]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc_id, content in enumerate(contents):
        removal_mask = [False] * len(content)
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                removal_mask[start : start + length] = [True] * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        stats = {"n_bytes": len(content), "n_removed": sum(removal_mask)}
        rows.append(
            {
                "doc_id": doc_id,
                "kept": retained_bytes,
                **stats,
                "spans": find_flagged_spans(removal_mask),
            }
        )
    return rows


@pytest.mark.parametrize("digits", [2, 3])
def test_sorts_suffixes_across_blocks_and_distributes_ties_across_buckets(
    spark, digits
):
    rng, depth = random.Random(1), 20
    texts = [
        bytes(rng.choices(b"\x00ab\xff", [1, 20, 3, 1], k=size))
        for size in (20, 21, 22, 900, 901, 902)
    ]
    texts += [b"a" * 900] * 3

    def make_block(block_id: int, text: bytes) -> pa.RecordBatch:
        suffix_offsets = np.arange(len(text) - depth + 1)
        return make_block_row(
            block_id,
            np.frombuffer(text, np.uint8),
            suffix_offsets,
            1000 * block_id + suffix_offsets,
            depth,
        )

    def make_bucket_row(bucket: int, tags: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"bucket": [bucket], "tags": pa.array([tags], pa.list_(pa.int64()))}
        )

    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(
            [make_block(*indexed_text) for indexed_text in enumerate(texts)]
        )
    )
    with Workspace(spark, "sorting") as workspace:
        sorter = SuffixSorter(Router(base=3, digits=digits), workspace)
        buckets = sorter.visit_in_order(
            blocks_df,
            depth,
            np.dtype("<i8"),
            make_bucket_row,
            "bucket long, tags array<long>",
        )
        buckets = [row["tags"] for row in collect_sorted(buckets, "bucket")]

    actual = [
        texts[tag // 1000][tag % 1000 :][:depth] for tags in buckets for tag in tags
    ]
    assert actual == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert len({tag for tags in buckets for tag in tags}) == len(actual)
    assert max(map(len, buckets)) < actual.count(b"a" * depth) / 2


def test_removes_200_byte_repeats_and_keeps_199_byte_repeats(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 400)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 12_000)
    shared_substrings = [
        generate_text(random.Random(size), 40)[:size] for size in (199, 200)
    ]
    texts = [
        text
        for substring in shared_substrings
        for text in (f"<{substring}A", f"{substring}B")
    ]
    texts += [
        base_text,
        base_text,
        *(apply_random_edits(rng, base_text, 8) for _ in range(4)),
        long_text,
        f"{long_text[70_000:]} é {long_text}",
        "ab" * 101,
    ]
    texts += ["z" * 200, "y" * 201, passage[:150], passage[150:], *EDGE_CASE_TEXTS]
    excerpts = (
        passage[rng.randrange(200) :][: rng.randint(180, 260)] for _ in range(60)
    )
    texts += [
        f"{generate_text(rng, 3, 4)}{excerpt}{generate_text(rng, 3, 4)}"
        for excerpt in excerpts
    ]

    actual = collect_sorted(
        remove_repeated_bytes(
            add_duplicate_and_null_rows(documents(spark, texts)),
            200,
            ShuffleConfig(4000, slab_bytes=3000),
        )
    )

    assert actual == brute_force_dedup(texts, 200)
    assert [row["n_removed"] for row in actual[:4]] == [0, 0, 200, 200]


@pytest.mark.parametrize("length", [1, 13])
def test_removes_short_repeats_in_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(25)] + [
        "c"
    ]
    actual_df = remove_repeated_bytes(
        documents(spark, texts), length, ShuffleConfig(400, slab_bytes=200)
    )
    assert collect_sorted(actual_df) == brute_force_dedup(texts, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()


def test_deduplicated_bytes_query_hashes_retained_bytes(spark, tiny_data):
    expected = [
        [
            row["doc_id"],
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        ]
        for row in brute_force_dedup(read_texts(tiny_data), 200)
    ]
    assert [
        list(row.values())
        for row in collect_sorted(queries.deduplicated_bytes(spark, tiny_data))
    ] == expected
