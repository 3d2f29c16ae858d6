"""Archive coverage, download plans and cache invalidation, based on the file listing without reading any feed file."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_from_unix_date,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    last_day,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    unix_date,
    when,
)

from hourgrid.feeds import FEEDS
from hourgrid.functions.paths import is_feed_file, path_symbol
from hourgrid.functions.time import month_label

# Group 1 captures the path through the month; group 2 captures the day suffix, which is empty for monthly files.
_DATED_PATH_PATTERN = r"(?s)\A(.*-\d{4}-\d\d)(-\d\d|)\.zip\z"


def archive_coverage(
    listing: DataFrame, universe: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the archive ``path`` and ``source`` (``monthly``, ``daily`` or ``missing``) per symbol, feed and day.

    Monthly files take precedence over daily files, and zero-byte files are treated as missing.
    """
    return _match_days_to_archives(listing, universe, start, end).selectExpr(
        "symbol",
        "feed",
        "day",
        "CASE WHEN suffix IS NULL THEN 'missing' WHEN suffix = '' THEN 'monthly' ELSE 'daily' END AS source",
        "concat(stem, suffix, '.zip') AS path",
    )


def archive_fetch_plan(
    listing: DataFrame, universe: DataFrame, start: date, end: date
) -> DataFrame:
    """List the archives to download, each with the number of ``missing_days`` it would cover.

    A month that is complete by ``end`` is fetched as one file if its feed has monthly files, otherwise as daily files.
    Incomplete months are always fetched as daily files.
    """
    missing = _match_days_to_archives(listing, universe, start, end).filter(
        "suffix IS NULL"
    )
    suffix = when(col("monthly") & (last_day("day") <= end), "").otherwise(
        col("day_suffix")
    )
    return missing.groupBy(
        "symbol", "feed", concat("stem", suffix, lit(".zip")).alias("path")
    ).agg(F.min("day").alias("first_missing_day"), count("*").alias("missing_days"))


def cache_rebuild_plan(
    cache_entries: DataFrame,
    listing: DataFrame,
    universe: DataFrame,
    end_date: date | None,
    code_version: str,
) -> DataFrame:
    """Determine whether each universe symbol's latest cache entry must be rebuilt, with the first matching ``reason``.

    Args:
        cache_entries: the log of per-symbol results cached by earlier builds.
        end_date: the end date of the planned build.
        code_version: the code version of the planned build.
    """
    entry = struct(
        "written_at",
        "entry_id",
        "code_version",
        "cutoff",
        "row_count",
        "null_open_count",
    )
    latest = (
        cache_entries.groupBy("symbol")
        .agg(F.max(entry).alias("entry"))
        .select("symbol", "entry.*")
    )
    feed_files = listing.filter(is_feed_file() & (col("size_bytes") > 0))
    last_modified = feed_files.groupBy(path_symbol().alias("symbol")).agg(
        F.max("modified_at").alias("last_delivery")
    )
    reason = (
        when(col("entry_id").isNull(), "missing")
        .when(~col("code_version").eqNullSafe(code_version), "version")
        .when(expr("row_count IS NULL OR null_open_count IS NULL"), "unreadable")
        .when(expr("row_count = null_open_count"), "empty")
        .when(coalesce(col("cutoff") != lit(end_date), lit(True)), "range")
        .when(expr("last_delivery > written_at"), "new_files")
        .otherwise("fresh")
    )
    plan = (
        universe.join(latest, "symbol", "left")
        .join(last_modified, "symbol", "left")
        .withColumn("reason", reason)
    )
    return plan.selectExpr(
        "symbol", "entry_id", "reason", "reason != 'fresh' AS rebuild"
    )


def _match_days_to_archives(
    listing: DataFrame, universe: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each expected symbol, feed and day with its path ``stem`` and the ``suffix`` of the archive covering it.

    Expected and existing files are joined by month and then exploded into days, to avoid shuffling daily rows.
    """
    existing = (
        listing.filter((col("size_bytes") > 0) & col("path").rlike(_DATED_PATH_PATTERN))
        .groupBy(regexp_extract("path", _DATED_PATH_PATTERN, 1).alias("stem"))
        .agg(
            collect_set(regexp_extract("path", _DATED_PATH_PATTERN, 2)).alias(
                "suffixes"
            )
        )
    )
    # An explicit partition count stops AQE from coalescing small partitions before the explode grows them about 30x.
    num_partitions = int(universe.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = (
        _get_expected_months(universe, start, end)
        .repartition(num_partitions, "stem")
        .join(existing, "stem", "left")
    )
    days = months.selectExpr(
        "*", "explode(sequence(first_day, last_day)) AS day_number"
    )
    days = days.withColumn("day", date_from_unix_date("day_number"))
    days = days.withColumn(
        "day_suffix", expr("concat('-', lpad(string(day(day)), 2, '0'))")
    )
    monthly_suffix = when(col("monthly") & array_contains("suffixes", ""), "")
    daily_suffix = when(
        array_contains("suffixes", col("day_suffix")), col("day_suffix")
    )
    return days.withColumn("suffix", coalesce(monthly_suffix, daily_suffix))


def _get_expected_months(universe: DataFrame, start: date, end: date) -> DataFrame:
    feeds = [
        struct(lit(feed.name), lit(feed.tag), lit(feed.has_monthly_files))
        for feed in FEEDS
    ]
    first_month = start.replace(day=1)
    months = sequence(
        lit(first_month), lit(max(first_month, end)), expr("INTERVAL 1 MONTH")
    )
    expected = universe.select(
        "symbol", inline(array(*feeds)).alias("feed", "tag", "monthly")
    )
    expected = expected.withColumn("month", explode(months)).withColumns(
        {
            "stem": format_string(
                "%s/%s/%s-%s-%s",
                "feed",
                "symbol",
                "symbol",
                "tag",
                month_label("month"),
            ),
            "first_day": unix_date(greatest("month", lit(start))),
            "last_day": unix_date(least(last_day("month"), lit(end))),
        }
    )
    return expected.filter("first_day <= last_day")
