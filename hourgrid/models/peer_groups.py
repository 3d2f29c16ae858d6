"""Peer groups of symbols, by k-means on their volatility, liquidity and funding."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from hourgrid.functions.numeric import positive_or_null, has_multiple_values
from hourgrid.operators.selection import active_only, drop_null_rows
from hourgrid.storage.scratch import materialize

BEHAVIOUR_FEATURES = ["volatility", "log_volume", "mean_funding"]

Point = tuple[float, ...]

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2000


def symbol_behaviour(panel: DataFrame, min_returns: int = 100) -> DataFrame:
    """Compute each symbol's features over its active hours, dropping symbols with too few returns or a null feature."""
    # Averaging a constant rate can introduce rounding error, which standardisation would amplify.
    mean_funding = when(
        has_multiple_values("funding_rate"), avg("funding_rate")
    ).otherwise(F.min("funding_rate"))
    features = (
        active_only(panel)
        .groupBy("symbol")
        .agg(
            when(count("ret_1h") >= min_returns, stddev_samp("ret_1h")).alias(
                "volatility"
            ),
            log(positive_or_null(avg("dollar_volume"))).alias("log_volume"),
            mean_funding.alias("mean_funding"),
        )
    )
    return drop_null_rows(features, *BEHAVIOUR_FEATURES)


def symbol_behaviour_clusters(panel: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the :func:`symbol_behaviour` features with each symbol's ``cluster``."""
    return k_means(
        materialize(symbol_behaviour(panel), "behaviour"),
        BEHAVIOUR_FEATURES,
        num_clusters,
    )


def k_means(df: DataFrame, features: Sequence[str], num_clusters: int) -> DataFrame:
    """Add a ``cluster`` label by running k-means on the standardised features.

    Clusters are numbered from 1 in order of their minimum symbol. No cluster is empty, and there are fewer than
    ``num_clusters`` only if there are fewer distinct points. Unlike ``pyspark.ml``, the result is independent of
    partitioning. Each iteration of Lloyd's algorithm runs one aggregation over ``df``, so it should be materialized.
    """
    scaled_features = _standardise_features(df, features)
    points = df.withColumns(scaled_features)
    centroids: list[Point] = []
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < num_clusters and (
            next_centroid := _sample_next_centroid(
                points, list(scaled_features), centroids
            )
        ):
            centroids.append(next_centroid)
        if not centroids:
            return df.withColumn("cluster", lit(None).cast("int"))
        distances = _squared_distances(list(scaled_features), centroids)
        assigned = points.withColumn(
            "cluster", array_position(distances, array_min(distances)).cast("int")
        )
        cluster_stats = sorted(
            assigned.groupBy("cluster")
            .agg(F.min("symbol"), *map(avg, scaled_features))
            .collect()
        )
        means = [tuple(mean) for _, _, *mean in cluster_stats]
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            min_symbols = [symbol for _, symbol, *_ in cluster_stats]
            labels = [sorted(min_symbols).index(symbol) + 1 for symbol in min_symbols]
            return assigned.withColumn(
                "cluster", element_at(lit(labels), col("cluster"))
            ).drop(*scaled_features)
        centroids = means
    raise ArithmeticError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _standardise_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Build a z-score expression for each feature; a constant feature becomes 0."""
    stat_exprs = (
        array(avg(name), when(has_multiple_values(name), stddev_samp(name)))
        for name in features
    )
    stats = df.agg(*stat_exprs).first()
    return {
        f"_{name}": (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    }


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    squared_diffs = (
        [f"pow({name} - ({value!r}D), 2)" for name, value in zip(features, centroid)]
        for centroid in centroids
    )
    return array(*(expr(" + ".join(terms)) for terms in squared_diffs))


def _sample_next_centroid(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Sample a point with probability proportional to its squared distance to the nearest centroid (k-means++).

    Selects the smallest exponentially distributed key. A hash of the symbol replaces the random number, so sampling
    is deterministic.
    """
    weight = (
        array_min(_squared_distances(features, centroids)) if centroids else lit(1.0)
    )
    uniform = (
        shiftrightunsigned(xxhash64("symbol", lit(len(centroids))), 12) + 0.5
    ) / 2.0**52
    sampling_key = when(
        weight > _CONVERGENCE_TOLERANCE**2, struct(-log(uniform) / weight, "symbol")
    )
    centroid = points.agg(min_by(array(*features), sampling_key)).first()[0]
    return centroid and tuple(centroid)
