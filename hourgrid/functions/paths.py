"""Column expressions for parsing a feed file's ``path``, which has the form ``feed/symbol/name.zip``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from hourgrid.feeds import FEEDS, Feed


def is_feed_file(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Check whether the path matches the zip file layout of one of the given feeds."""
    return col("path").rlike(
        rf"\A(?:{'|'.join(feed.name for feed in feeds)})/[^/]*/[^/]*\.zip\z"
    )


def path_feed() -> Column:
    return expr("split_part(path, '/', 1)")


def path_symbol() -> Column:
    return expr("split_part(path, '/', 2)")
