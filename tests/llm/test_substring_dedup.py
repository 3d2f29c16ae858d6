"""Tests for passage deduplication against a pure-Python reference implementation."""

import hashlib
import random

import pytest

from hourgrid.llm import queries
from hourgrid.llm.packets import ShuffleConfig
from hourgrid.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    generate_text,
    find_flagged_spans,
    read_texts,
    add_duplicate_and_null_rows,
    words_of,
)


def brute_force_dedup(texts: list[str | None], window: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        retained_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        stats = {"n_words": len(words), "n_removed": sum(removal_mask)}
        rows.append(
            {
                "doc_id": doc_id,
                "text": retained_words,
                **stats,
                "spans": find_flagged_spans(removal_mask),
            }
        )
    return rows


def collect_tokenised(df) -> list[dict]:
    return [row | {"text": words_of(row["text"])} for row in collect_sorted(df)]


def test_removes_repeated_windows_at_every_alignment(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 300)
    long_text = generate_text(rng, 30_000)
    texts = []
    for offset in range(10):
        for size in (19, 20):
            passage = generate_text(rng, size)
            texts += [
                f"{generate_text(rng, offset)} {passage} {generate_text(rng, 5)}",
                f"{generate_text(rng, 3)}\n{passage}",
            ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \t\n"),
        apply_random_edits(rng, base_text, 9),
        "la " * 21,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{long_text} {long_text}", f"{'q' * 5000} " * 25]

    actual = collect_tokenised(
        remove_repeated_passages(add_duplicate_and_null_rows(documents(spark, texts)))
    )

    assert actual == brute_force_dedup(texts, 20)
    assert [row["n_removed"] for row in actual[:40]] == [0, 0, 0, 20] * 10


@pytest.mark.parametrize("window", [1, 7, 10])
def test_deduplicates_frequent_blocks_across_multiple_shuffles(spark, window):
    rng = random.Random(window)
    texts = [generate_text(rng, rng.randrange(60), vocabulary=2) for _ in range(30)]
    shuffle_config = ShuffleConfig(group_records=60, fan_out=3, slab_bytes=200)
    assert collect_tokenised(
        remove_repeated_passages(documents(spark, texts), window, shuffle_config)
    ) == brute_force_dedup(texts, window)


def test_keeps_occurrence_with_lowest_doc_id_and_preserves_whitespace(spark):
    docs = documents(spark, ["One.\n\na b c  Two.\n", "a b c"], ids=[2**62, -5])
    assert [
        row["text"] for row in collect_sorted(remove_repeated_passages(docs, window=3))
    ] == ["a b c", "One.\n\nTwo.\n"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_deduplicated_passages_query_hashes_retained_words(spark, small_data):
    expected = [
        [
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            hashlib.sha256(" ".join(row["text"]).encode()).hexdigest(),
        ]
        for row in brute_force_dedup(read_texts(small_data), 20)
    ]
    assert [
        list(row.values())
        for row in collect_sorted(queries.deduplicated_passages(spark, small_data))
    ] == expected
