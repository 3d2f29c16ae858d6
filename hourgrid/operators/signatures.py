"""Signatures of a panel's source records, used by later jobs to detect any change to its input.

Arrival times are not reliable for this: a file can be loaded long after it was fetched, or be reissued under the same
name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from hourgrid.feeds import PANEL_INPUTS
from hourgrid.functions.hashing import row_hash, sum_of_hashes
from hourgrid.functions.time import hour_number, hour_start
from hourgrid.grid import Grid
from hourgrid.operators.hourly import LINE_ORDER
from hourgrid.operators.selection import filter_time


def compute_input_signatures(
    readings: DataFrame, universe: DataFrame, grid: Grid
) -> DataFrame:
    """Compute a ``signature`` of the records for each universe ``symbol`` and 24-hour bucket starting at ``period``.

    The signature covers each record's source position, hour and values. Buckets are aligned to the end of the grid, so
    a later end date only appends new ones.
    """
    hour = hour_number()
    records = filter_time(readings, grid.first_hour, grid.last_hour)
    by_period = records.groupBy(
        "symbol",
        (hour - pmod(hour - grid.hour_numbers.stop, lit(24))).alias("first_hour"),
    )
    signatures = by_period.agg(
        sum_of_hashes(
            row_hash(["feed", "timestamp", *LINE_ORDER, *PANEL_INPUTS])
        ).alias("signature")
    )
    universe_signatures = signatures.join(universe, "symbol", "left_semi")
    return universe_signatures.select(
        "symbol", hour_start("first_hour").alias("period"), "signature"
    )


def find_earliest_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the symbols whose signatures differ, with the start of the earliest changed period as ``changed_from``."""
    joined = stored.withColumnRenamed("signature", "stored").join(
        current, ["symbol", "period"], "full"
    )
    return (
        joined.filter("NOT stored <=> signature")
        .groupBy("symbol")
        .agg(F.min("period").alias("changed_from"))
    )
