"""Tests for sketches and near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from hourgrid.llm import queries
from hourgrid.llm.near_dedup import SimilarityConfig, near_duplicate_groups, sketch_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    read_texts,
    add_duplicate_and_null_rows,
    words_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[dict]:
    shingle_sets = []
    for words in (
        words_of((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    component_ids = find_connected_components(
        len(shingle_sets),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ],
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, (shingles, component_id) in enumerate(
            zip(shingle_sets, component_ids)
        )
    ]


@pytest.mark.parametrize("size", [1, 20, 2000])
def test_sketches_fill_all_bins_and_match_minhash_accuracy(size):
    elements = (
        np.random.default_rng(size)
        .integers(2**63, size=(200, 4 * size))
        .astype(np.uint64)
    )
    offsets = 3 * size * np.arange(201)
    left, right = (
        sketch_sets(subset.ravel(), offsets, 160)
        for subset in (elements[:, size:], elements[:, :-size])
    )
    match_rates = (left == right).mean(axis=1)
    assert (left >> 48).max() < 2 * 160
    assert (
        match_rates.mean() == pytest.approx(0.5, abs=0.01)
        and match_rates.std() < 1.15 * (0.25 / 160) ** 0.5
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 104)
    boilerplate = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    texts = [
        base_text,
        " ".join(base_text.split()[:84]),
        " ".join(base_text.split()[21:]),
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += EDGE_CASE_TEXTS * 2
    texts += ["Two Words", "two\n words", "É", "é", *[generate_text(rng, 30)] * 40]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(60))}" for _ in range(60)
    ]

    actual = collect_sorted(
        near_duplicate_groups(add_duplicate_and_null_rows(documents(spark, texts)))
    )

    assert actual == brute_force_dedup(texts, 5)
    assert [row["component_id"] for row in actual[:5]] == [0, 0, 2, 3, 3]


def test_tiled_comparison_finds_edges_not_involving_first_bucket_member(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.sample([f"w{i}" for i in range(36)], 27)) for _ in range(150)]
    expected = brute_force_dedup(texts, 1)
    assert 20 < sum(row["kept"] for row in expected) < 140
    assert (
        collect_sorted(
            near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(shingle_words=1), tile=16
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicates_query_uses_four_word_shingles(spark, tiny_data):
    assert collect_sorted(
        queries.near_duplicates(spark, tiny_data)
    ) == brute_force_dedup(read_texts(tiny_data), 4)
