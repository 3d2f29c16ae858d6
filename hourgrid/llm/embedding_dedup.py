"""Embedding deduplication with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).

Unit vectors have cosine similarity >= ``c`` if and only if their distance is at most ``epsilon = sqrt(2 - 2c)``, and
projection never increases that distance. Vectors are projected onto their leading principal axes and sorted by cell
in a grid of width epsilon. The sorted sequence is then self-joined: a pair of intervals is pruned if their bounding
boxes are more than epsilon apart, and split otherwise. Spark prunes down to blocks, then tasks recurse within them.

The join is exact, but pruning depends on the data. If vectors are spread uniformly over many dimensions, no block
pairs can be pruned and the computation, though not the output, is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from hourgrid.llm import arrays
from hourgrid.llm.tables import number_rows, deduplicate_by_key
from hourgrid.models.components import connected_components
from hourgrid.storage.scratch import Workspace, materialize

_LINKS_SCHEMA = "node long, links long, root long"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GridJoinConfig:
    """Performance settings for the grid join. They do not affect the results."""

    axes: int = 16
    fan_out: int = 16
    block_rows: int = 4096
    leaf_rows: int = 512


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    config: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Group near-duplicates by linking vectors with a double-precision cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (minimum ``vec_id`` in the connected
    component) and a ``kept`` flag. Identical vectors are deduplicated before comparison.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Rows with a null ``vec_id`` are dropped, and duplicate IDs keep the greatest vector.
    Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )

    with Workspace(rows.sparkSession, "embedding-dedup") as workspace:
        by_embedding = rows.filter(is_valid).groupBy("embedding")
        points = workspace.store(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        links = [points.selectExpr("node", "copies - 1 AS links", "node AS root")]
        for dimension, count in (
            points.groupBy(size("embedding")).count().filter("count > 1").collect()
        ):
            same_dim_points = points.filter(size("embedding") == dimension)
            links.append(
                _self_join(
                    same_dim_points, dimension, count, min_cosine, config, workspace
                )
            )
        links = workspace.store(reduce(DataFrame.union, links))

        link_counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
        link_counts = link_counts.join(
            connected_components(links.select("node", "root")), "node", "left"
        )
        clustered = rows.filter(is_valid).join(
            points.join(link_counts, "node"), "embedding"
        )
        clustered = clustered.selectExpr(
            "vec_id", "n_links", "coalesce(component, node) AS component_id"
        )
        groups = clustered.union(
            rows.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        )
        return materialize(
            groups.withColumn("kept", expr("vec_id = component_id")),
            "embedding-duplicates",
        )


def find_candidate_block_pairs(
    points: DataFrame, n_rows: int, n_axes: int, epsilon: float, config: GridJoinConfig
) -> DataFrame:
    """Return block pairs ``a <= b`` that may have points within ``epsilon``, using ``block`` and ``coordinates``."""
    mins, maxs = (
        array(*(agg(col("coordinates")[axis]) for axis in range(n_axes)))
        for agg in (F.min, F.max)
    )
    squared_gaps = (
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_axes)
    )
    within_epsilon = expr(" + ".join(squared_gaps)) <= epsilon**2 + _ROUNDING_TOLERANCE

    blocks_per_interval = 1
    while blocks_per_interval * config.block_rows < n_rows:
        blocks_per_interval *= config.fan_out
    pairs = points.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    while blocks_per_interval := blocks_per_interval // config.fan_out:
        boxes = points.groupBy(expr(f"block div {blocks_per_interval}")).agg(mins, maxs)
        for side in "ab":
            children = explode(
                sequence(
                    col(side) * config.fan_out, (col(side) + 1) * config.fan_out - 1
                )
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = pairs.filter((col("a") <= col("b")) & within_epsilon).select("a", "b")
    return pairs


def _self_join(
    points: DataFrame,
    dimension: int,
    count: int,
    min_cosine: float,
    config: GridJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    epsilon = math.sqrt(2 - 2 * min_cosine)
    axes = _principal_axes(points, dimension, count)[:, : config.axes]

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = _normalise_rows(_to_scaled_matrix(vectors)) @ axes
        return arrays.to_lists(
            coordinates.ravel(), axes.shape[1] * np.arange(len(vectors) + 1)
        )

    cells = transform(
        "coordinates",
        lambda coordinate: floor(coordinate / max(epsilon, _ROUNDING_TOLERANCE)),
    )
    projected = points.withColumn("coordinates", project("embedding")).withColumn(
        "cells", cells
    )
    sorted_points = number_rows(
        projected, "position", ["cells", "coordinates", "node"], workspace.store
    )
    sorted_points = sorted_points.withColumn(
        "block", expr(f"position div {config.block_rows}")
    )

    pairs = find_candidate_block_pairs(
        sorted_points, count, axes.shape[1], epsilon, config
    )
    point = struct("position", "node", "copies", "embedding", "coordinates")
    blocks = sorted_points.groupBy("block").agg(collect_list(point).alias("points"))
    paired_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("a", "b")))
    ).join(blocks, "block")

    def join_block_pair(pair: pa.Table) -> pa.Table:
        return _join_blocks(pair, min_cosine, config.leaf_rows)

    return paired_blocks.groupBy("a", "b").applyInArrow(join_block_pair, _LINKS_SCHEMA)


def _principal_axes(points: DataFrame, dimension: int, count: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance matrix as columns, in descending order of variance."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimension + 1, dimension))
        for batch in filter(len, batches):
            unit_vectors = _normalise_rows(_to_scaled_matrix(batch["embedding"]))
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "sum": sums.ravel()[nonzero_indices]}
        )

    partial_sums = points.select("embedding").mapInArrow(
        sum_moments, "cell long, sum double"
    )
    totals = partial_sums.groupBy("cell").sum("sum").toArrow()
    moments = np.zeros((dimension + 1, dimension))
    moments.ravel()[totals[0].to_numpy()] = totals[1].to_numpy() / count
    return np.linalg.eigh(
        moments[:-1] - np.outer(moments[-1], moments[-1])
    ).eigenvectors[:, ::-1]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return one row per vector, scaled by a power of two to avoid overflow and underflow when squaring."""
    matrix = arrays.from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_blocks(blocks: pa.Table, min_cosine: float, leaf_rows: int) -> pa.Table:
    """Join two blocks, or self-join one, and return each linked point's link count and local component root."""
    points = blocks["points"].combine_chunks().flatten().sort(by="position")
    nodes = points.field("node").to_numpy()
    copy_counts = points.field("copies").to_numpy()
    vectors = _to_scaled_matrix(points.field("embedding"))
    unit_vectors = _normalise_rows(vectors)
    sq_norms = np.vecdot(vectors, vectors)
    coordinates = arrays.from_lists(points.field("coordinates"))[0].reshape(
        len(points), -1
    )
    block_a = slice(
        0, len(blocks["points"][int(np.argmin(blocks["block"].to_numpy()))])
    )
    block_b = slice(block_a.stop, len(points)) if len(blocks) == 2 else block_a

    link_counts = np.zeros(len(points), np.int64)
    labels = np.arange(len(points))
    for left, right in _iter_candidate_leaf_pairs(
        coordinates,
        block_a,
        block_b,
        2 - 2 * min_cosine + _ROUNDING_TOLERANCE,
        leaf_rows,
    ):
        cosines = unit_vectors[left] @ unit_vectors[right].T
        candidates = np.flatnonzero(cosines >= min_cosine - _ROUNDING_TOLERANCE)
        a = left.start + candidates // cosines.shape[1]
        b = right.start + candidates % cosines.shape[1]
        # Normalisation introduces rounding error, so recheck borderline pairs with the unnormalised vectors.
        is_match = a < b
        borderline = cosines.ravel()[candidates] < min_cosine + _ROUNDING_TOLERANCE
        exact = np.vecdot(vectors[a[borderline]], vectors[b[borderline]]) / np.sqrt(
            sq_norms[a[borderline]] * sq_norms[b[borderline]]
        )
        is_match[borderline] &= exact >= min_cosine
        a, b = a[is_match], b[is_match]
        np.add.at(
            link_counts, np.concatenate([a, b]), copy_counts[np.concatenate([b, a])]
        )
        labels = arrays.union_components(labels, a, b)

    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": min_nodes[labels]}
    ).filter(link_counts > 0)


def _iter_candidate_leaf_pairs(
    coordinates: np.ndarray,
    left: slice,
    right: slice,
    squared_epsilon: float,
    leaf_rows: int,
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect the longer interval until both fit in a leaf, pruning distant and symmetric pairs."""
    a, b = coordinates[left], coordinates[right]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(0)
    if left.start >= right.stop or gaps @ gaps > squared_epsilon:
        return
    if max(len(a), len(b)) <= leaf_rows:
        yield left, right
        return
    longer = left if len(a) >= len(b) else right
    midpoint = (longer.start + longer.stop) // 2
    for half in (slice(longer.start, midpoint), slice(midpoint, longer.stop)):
        pair = (half, right) if len(a) >= len(b) else (left, half)
        yield from _iter_candidate_leaf_pairs(
            coordinates, *pair, squared_epsilon, leaf_rows
        )
