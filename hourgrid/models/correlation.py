"""Exact pairwise correlations of returns, reduced to nearest neighbours or to clusters.

Every pair is a candidate, so the computation is inherently quadratic, but far less data is shuffled. Symbols are hashed
into blocks of bounded size, and each task multiplies two blocks as dense matrices, one week and one sub-tile at a time,
so its memory use is dominated by the running moments of its pairs. A task emits a few rows per symbol (its top
neighbours or its local cluster) and never the full set of pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    xxhash64,
)

from hourgrid.functions.time import hour_number
from hourgrid.models.components import connected_components
from hourgrid.models.vectors import return_vectors
from hourgrid.operators.selection import union_all
from hourgrid.session import register_module_by_value, small_batches
from hourgrid.storage.scratch import materialize

register_module_by_value(__name__)

MIN_COMMON_HOURS = 100

# Spark sorts at most about 200 MB of returns per block, and a task's pairwise moments take about 50 MB.
_BLOCK_RETURNS = 16_000_000
_BLOCK_SYMBOLS = 1024
_MIN_BLOCKS = 3
# Merging a week into the moments allocates about twenty temporary matrices, with at most this many rows and columns.
_PATCH_SYMBOLS = 192

_WEEK_HOURS = 168
# This sentinel sorts before all real weeks. Its rows only list a block's symbols.
_SYMBOL_LIST_SENTINEL_WEEK = -(2**31)

# Floating-point error in a matrix product depends on row position. Round before ranking so that identical series tie.
_RANKED_DECIMALS = 12
# A variance below this fraction of its sum of squares has lost too much precision to cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-3


class _Tile(NamedTuple):
    """A correlation submatrix of ``symbols`` (rows) by ``partners`` (columns), both sorted; NaN for ineligible pairs."""

    symbols: np.ndarray
    partners: np.ndarray
    correlation: np.ndarray
    common_hours: np.ndarray

    def mirrored(self) -> "_Tile":
        return _Tile(
            self.partners, self.symbols, self.correlation.T, self.common_hours.T
        )


class _Moments(NamedTuple):
    """Pairwise statistics over common hours: the count, both means, and centred sums of squares and cross-products."""

    hours: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    spread_x: np.ndarray
    spread_y: np.ndarray
    spread_xy: np.ndarray

    def merged(self, other: "_Moments") -> "_Moments":
        """Merge moments with the Chan-Golub-LeVeque update. A constant series keeps a variance of exactly 0."""
        hours = self.hours + other.hours
        other_fraction = other.hours / np.maximum(hours, 1)
        weight = self.hours * other_fraction
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        return _Moments(
            hours,
            self.mean_x + other_fraction * delta_x,
            self.mean_y + other_fraction * delta_y,
            self.spread_x + other.spread_x + weight * delta_x * delta_x,
            self.spread_y + other.spread_y + weight * delta_y * delta_y,
            self.spread_xy + other.spread_xy + weight * delta_x * delta_y,
        )

    def correlation(self, min_hours: int) -> np.ndarray:
        """Return Pearson correlations; NaN for pairs with fewer than ``min_hours`` common hours or zero variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = self.spread_xy / np.sqrt(self.spread_x * self.spread_y)
        is_eligible = (
            (self.hours >= min_hours) & (self.spread_x > 0) & (self.spread_y > 0)
        )
        return np.where(is_eligible, correlation.clip(-1, 1), np.nan)


def correlated_neighbours(
    panel: DataFrame, neighbours: int = 5, min_hours: int = MIN_COMMON_HOURS
) -> DataFrame:
    """Return each symbol's most positively correlated neighbours, ranked in ``place`` with ties broken by name.

    Each correlation uses only the hours in which both symbols have an active return, and needs at least ``min_hours``.
    """
    candidates = _reduce_tiles(
        panel,
        min_hours,
        partial(_top_neighbours, count=neighbours),
        "symbol STRING, neighbour STRING, correlation DOUBLE, common_hours BIGINT",
    )
    sort_key = rint(col("correlation") * 10.0**_RANKED_DECIMALS)
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(sort_key.desc(), "neighbour")
    )
    ranked_df = candidates.select(
        "symbol", rank.alias("place"), "neighbour", "correlation", "common_hours"
    )
    return ranked_df.filter(col("place") <= neighbours)


def correlation_clusters(
    panel: DataFrame, threshold: float = 0.7, min_hours: int = MIN_COMMON_HOURS
) -> DataFrame:
    """Cluster symbols into connected components, with an edge for each correlation of at least ``threshold``.

    ``cluster`` is the component's minimum symbol, and ``links`` is the symbol's degree.
    """
    local_clusters = _reduce_tiles(
        panel,
        min_hours,
        partial(_local_clusters, threshold=threshold),
        "symbol STRING, root STRING, links BIGINT",
    )
    clusters = connected_components(local_clusters.select("symbol", "root")).toDF(
        "symbol", "cluster"
    )
    degrees = local_clusters.groupBy("symbol").agg(F.sum("links").alias("links"))
    members = degrees.join(clusters, "symbol", "left").withColumn(
        "cluster", coalesce("cluster", "symbol")
    )
    non_root_counts = clusters.groupBy("cluster").count()
    return members.join(non_root_counts, "cluster", "left").selectExpr(
        "symbol", "cluster", "1 + coalesce(count, 0) AS cluster_size", "links"
    )


def _reduce_tiles(
    panel: DataFrame,
    min_hours: int,
    reducer: Callable[[list[_Tile]], pa.Table],
    schema: str,
) -> DataFrame:
    """Correlate each pair of blocks once, including self-pairs, and materialize the output of ``reducer``.

    ``reducer`` receives each off-diagonal tile together with its transpose, and each diagonal tile on its own.
    """
    week = floor(hour_number() / _WEEK_HOURS).alias("week")
    vectors = materialize(return_vectors(panel, week), "vectors")
    num_symbols, num_returns = vectors.selectExpr(
        "count(DISTINCT symbol)", "coalesce(sum(size(hour_numbers)), 0)"
    ).first()
    num_blocks = max(
        _MIN_BLOCKS,
        math.ceil(num_symbols / _BLOCK_SYMBOLS),
        math.ceil(num_returns / _BLOCK_RETURNS),
    )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, pair_batches in _group_sorted_batches(batches, "first", "second"):
            weeks = (
                pa.Table.from_batches(week_batches)
                for _, week_batches in _group_sorted_batches(pair_batches, "week")
            )
            symbol_list = next(weeks).sort_by("symbol")
            first, second = (
                symbol_list["symbol"].filter(pc.equal(symbol_list["block"], block))
                for block in pair
            )
            tile = _correlate(
                first.combine_chunks(), second.combine_chunks(), weeks, min_hours
            )
            yield from reducer(
                [_symmetrise_diagonal_tile(tile)]
                if pair[0] == pair[1]
                else [tile, tile.mirrored()]
            ).to_batches()

    sentinel_rows = (
        vectors.select("symbol")
        .distinct()
        .withColumn("week", lit(_SYMBOL_LIST_SENTINEL_WEEK))
    )
    replicated_df = (
        union_all(vectors, sentinel_rows)
        .withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
    )
    tiles = replicated_df.repartitionById(
        num_blocks * (num_blocks + 1) // 2,
        expr("int(second * (second + 1) DIV 2 + first)"),
    )
    reduced_df = tiles.sortWithinPartitions("first", "second", "week").mapInArrow(
        reduce_partition, schema
    )
    with small_batches(panel.sparkSession):
        return materialize(reduced_df, "tiles")


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Lazily yield each key with its batch slices. The input must be sorted by the integer key ``columns``."""

    def iter_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in columns])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start].tolist(), batch[start:stop]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _correlate(
    symbols: pa.Array, partners: pa.Array, weeks: Iterable[pa.Table], min_hours: int
) -> _Tile:
    shape = len(symbols), len(partners)
    correlation = np.empty(shape)
    common_hours = np.empty(shape, dtype=np.int64)
    subtiles = list(
        product(_symbol_slices(len(symbols)), _symbol_slices(len(partners)))
    )
    totals = [
        _Moments(*(np.zeros_like(correlation[subtile]) for _ in _Moments._fields))
        for subtile in subtiles
    ]
    for week in weeks:
        (x, mask_x), (y, mask_y) = (
            _zero_filled(_week_matrix(week, block)) for block in (symbols, partners)
        )
        for index, (rows, columns) in enumerate(subtiles):
            totals[index] = totals[index].merged(
                _moments(x[rows], mask_x[rows], y[columns], mask_y[columns])
            )
    for subtile, total in zip(subtiles, totals):
        correlation[subtile], common_hours[subtile] = (
            total.correlation(min_hours),
            total.hours,
        )
    names = (np.array(block.to_pylist(), dtype=object) for block in (symbols, partners))
    return _Tile(*names, correlation, common_hours)


def _symbol_slices(symbols: int) -> list[slice]:
    return [
        slice(start, start + _PATCH_SYMBOLS)
        for start in range(0, symbols, _PATCH_SYMBOLS)
    ]


def _week_matrix(week: pa.Table, symbols: pa.Array) -> np.ndarray:
    """Pivot the returns of ``symbols`` into a matrix of symbol by hour of the week, with NaN for missing values."""
    filtered = week.filter(pc.is_in(week["symbol"], symbols))
    rows = np.repeat(
        pc.index_in(filtered["symbol"], symbols).to_numpy(),
        pc.list_value_length(filtered["returns"]).to_numpy(),
    )
    hours, returns = (
        pc.list_flatten(filtered[name]).to_numpy()
        for name in ("hour_numbers", "returns")
    )
    matrix = np.full((len(symbols), _WEEK_HOURS), np.nan)
    matrix[rows, hours % _WEEK_HOURS] = returns
    return matrix


def _zero_filled(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``returns`` with NaN replaced by 0, and a validity mask (1 where present, 0 where missing)."""
    return np.nan_to_num(returns), 1.0 - np.isnan(returns)


def _moments(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> _Moments:
    common_hours = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    mean_x = sum_x / np.maximum(common_hours, 1)
    mean_y = sum_y / np.maximum(common_hours, 1)
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    m2_x = sum_sq_x - sum_x * mean_x
    m2_y = sum_sq_y - sum_y * mean_y
    comoment = x @ y.T - sum_x * mean_y

    is_imprecise = (common_hours > 1) & (
        (m2_x < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (m2_y < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row in np.flatnonzero(is_imprecise.any(axis=1)):
        partners = np.flatnonzero(is_imprecise[row])
        common_mask = mask_x[row] * mask_y[partners] > 0
        mean_x[row, partners], dev_x = _centred(x[row], common_mask)
        mean_y[row, partners], dev_y = _centred(y[partners], common_mask)
        for moment, products in (
            (m2_x, dev_x * dev_x),
            (m2_y, dev_y * dev_y),
            (comoment, dev_x * dev_y),
        ):
            moment[row, partners] = products.sum(axis=1)
    return _Moments(common_hours, mean_x, mean_y, m2_x, m2_y, comoment)


def _centred(
    returns: np.ndarray, common_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and deviations over each row's common hours.

    Values are shifted by the row maximum first, which makes both results exact for a constant series.
    """
    shift = np.where(common_mask, returns, -np.inf).max(axis=1, keepdims=True)
    shifted = returns - shift
    mean = shifted.mean(axis=1, keepdims=True, where=common_mask)
    return (shift + mean).ravel(), np.where(common_mask, shifted - mean, 0)


def _symmetrise_diagonal_tile(tile: _Tile) -> _Tile:
    """Make a diagonal tile exactly symmetric and set its self-correlations to NaN."""
    correlation = np.minimum(tile.correlation, tile.correlation.T)
    np.fill_diagonal(correlation, np.nan)
    return tile._replace(correlation=correlation)


def _top_neighbours(sides: list[_Tile], count: int) -> pa.Table:
    def select_top_k(tile: _Tile) -> pa.Table:
        top_indices = np.argsort(
            -tile.correlation.round(_RANKED_DECIMALS), axis=1, kind="stable"
        )[:, :count]
        rows, ranks = np.nonzero(
            ~np.isnan(np.take_along_axis(tile.correlation, top_indices, axis=1))
        )
        columns = top_indices[rows, ranks]
        return pa.table(
            {
                "symbol": pa.array(tile.symbols[rows], pa.string()),
                "neighbour": pa.array(tile.partners[columns], pa.string()),
                "correlation": tile.correlation[rows, columns],
                "common_hours": tile.common_hours[rows, columns],
            }
        )

    return pa.concat_tables(map(select_top_k, sides))


def _local_clusters(sides: list[_Tile], threshold: float) -> pa.Table:
    """Return each symbol's degree within the tile and the minimum symbol of its local connected component."""
    names = np.sort(np.concatenate([tile.symbols for tile in sides]))
    adjacency = np.zeros((len(names), len(names)), dtype=bool)
    for tile in sides:
        indices = np.ix_(
            names.searchsorted(tile.symbols), names.searchsorted(tile.partners)
        )
        adjacency[indices] = tile.correlation >= threshold
    roots = np.full(len(names), -1)
    for start in range(len(names)):
        frontier = np.array([start] if roots[start] < 0 else [], dtype=int)
        while frontier.size:
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    symbols = pa.array(names, pa.string())
    return pa.table(
        {"symbol": symbols, "root": symbols.take(roots), "links": adjacency.sum(axis=1)}
    )
