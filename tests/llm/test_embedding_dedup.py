"""Tests for the grid order join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hourgrid.llm.embedding_dedup import (
    GridJoinConfig,
    find_candidate_block_pairs,
    embedding_duplicate_groups,
)
from tests.llm.corpus import collect_sorted, find_connected_components


def make_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in ("node", "copies", "position", "n_links")}
    )


@pytest.mark.parametrize(("dimension", "min_cosine"), [(3, 0.995), (24, 0.9)])
def test_link_counts_and_components_match_brute_force(spark, dimension, min_cosine):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(60, dimension))[rng.integers(60, size=400)] + rng.normal(
        0, 0.33, (400, dimension)
    )
    vectors = np.vstack([vectors, np.tile(vectors[7], (200, 1)), 3 * vectors[:5]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine

    config = GridJoinConfig(axes=4, fan_out=3, block_rows=50, leaf_rows=8)
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_sorted(
        embedding_duplicate_groups(embeddings, min_cosine, config), "vec_id"
    )

    assert [row["n_links"] for row in actual] == list(adjacency.sum(axis=1) - 1)
    assert [row["component_id"] for row in actual] == find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )


def test_distant_blocks_are_pruned(spark):
    sorted_df = spark.range(27).selectExpr(
        "id AS block", "array(double(id)) AS coordinates"
    )
    pairs = find_candidate_block_pairs(
        sorted_df, 27, 1, 1.0, GridJoinConfig(fan_out=3, block_rows=1)
    )
    assert sorted(pairs.collect()) == [
        (a, b) for a in range(27) for b in range(a, min(a + 2, 27))
    ]


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1e-200, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.001],
        [1.0, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (1, valid_vectors[1]),
        (1, None),
        (None, valid_vectors[0]),
    ]
    actual = collect_sorted(
        embedding_duplicate_groups(make_embeddings(spark, rows)), "vec_id"
    )
    assert [tuple(row.values()) for row in actual] == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ] + [(vec_id, 0, vec_id, True) for vec_id in range(2, 16)]


def test_empty_input_returns_empty_result(spark):
    assert embedding_duplicate_groups(make_embeddings(spark, [])).isEmpty()
