"""Deduplication of repeated runs of lines using a suffix array over line IDs, implemented entirely in Spark SQL.

A unique line cannot be part of a repeat, so it terminates a suffix like the end of a document. The segments
(``stretch``) of repeated lines in between are sorted by prefix doubling. Each pass pairs a suffix's prefix rank
(``name``) with the rank one sorted prefix length ahead, sorts the distinct pairs and assigns new ranks in that order.
Fully sorted segments skip later passes. A suffix's rank history (``names``) determines its position in the array.

The rank history also gives the longest common prefix (LCP) of adjacent suffixes. An interval whose LCP stays at or
above the minimum run length contains all occurrences of one run, of which only the first is kept.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    flatten,
    get,
    lead,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourgrid.functions.numeric import has_multiple_values
from hourgrid.functions.windows import unbounded_frame
from hourgrid.llm.tables import (
    hash_join_on_doc_id,
    join_with_aggregate,
    number_rows,
    deduplicate_by_key,
    total_before,
)
from hourgrid.storage.scratch import Workspace, materialize

_WHITE_SPACE = " \t\n\v\f\r"
_BREAK_BEFORE_CONTENT = r"\n(?=[^\S\n]*\S)"
# Compare the last 2 ** 6 lines of a common prefix directly, saving one join per binary search level.
_DIRECT_LEVEL = 6


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove each run of at least ``min_lines`` lines (any run by default) that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then line number. Comparison ignores leading and trailing whitespace.
    Blank lines are not counted, and are kept or removed with the preceding line.

    Returns the rows with the remaining ``text``, and adds or overwrites ``n_lines``, ``n_removed`` and the maximal
    removed ``runs`` (zero-based ``start``, exclusive ``end``). A fully duplicated document is left with empty text.

    Null text stays null and has no lines. Long texts are never truncated. Rows with a null ``doc_id`` are dropped,
    and duplicate IDs keep the greatest text. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("A run must hold at least one line")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        runs = materialize(
            _find_duplicate_runs(
                *line_suffix_array(docs, workspace), min_lines, workspace
            ),
            "line-runs",
        )

    rows = hash_join_on_doc_id(
        docs.select("doc_id", struct("*").alias("row")), runs, "left"
    )
    rows = rows.select(
        "row",
        coalesce("runs", array()).alias("runs"),
        _split_lines("row.text").alias("lines"),
    )
    removed_indices = flatten(
        transform("runs", lambda run: sequence(run["start"], run["end"] - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    result_columns = {
        "text": when(size("runs") > 0, deduplicated_text).otherwise(col("row.text")),
        "n_lines": when(col("row.text").rlike(r"\S"), size("lines"))
        .otherwise(0)
        .cast("long"),
        "n_removed": size(removed_indices).cast("long"),
        "runs": col("runs"),
    }
    columns = {name: col("row")[name] for name in docs.columns} | result_columns
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def line_suffix_array(
    docs: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Build the suffix array and LCP table as DataFrames backed by ``workspace``.

    The suffix array has ``doc_id``, ``line_no`` and ``rank`` (number of distinct smaller suffixes). For each ``rank``,
    the LCP table has the suffix ``length``, its ``first`` occurrence and ``lcp`` (lines shared with the previous rank).
    """
    suffixes = workspace.store(_with_lookahead_rank(_init_suffixes(docs, workspace), 1))
    finished = []
    while not suffixes.filter("open").isEmpty():
        finished.append(suffixes.filter("NOT needed"))
        suffixes = workspace.store(
            _with_lookahead_rank(
                _prefix_doubling_step(suffixes.filter("needed")), 2 ** len(finished)
            )
        )
    suffixes = reduce(DataFrame.unionByName, finished, suffixes)

    lookahead_window = _segment_window().rowsBetween(0, 2**_DIRECT_LEVEL - 1)
    prefix_ids = collect_list(col("names")[0]).over(lookahead_window).alias("head")
    suffixes = workspace.store(
        suffixes.select("doc_id", "line_no", "length", "names", prefix_ids)
    )
    unique_suffixes = suffixes.groupBy("names", "length").agg(
        F.min(struct("doc_id", "line_no")).alias("first")
    )
    unique_suffixes = workspace.store(
        number_rows(unique_suffixes, "rank", ["names"], workspace.store)
    )
    suffix_array = suffixes.join(unique_suffixes, "names").select(
        "doc_id", "line_no", "rank"
    )
    return suffix_array, workspace.store(
        _longest_common_prefixes(suffixes, unique_suffixes, len(finished), workspace)
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy("doc_id", "stretch").orderBy("line_no")


def _split_lines(text_col: str) -> Column:
    """Split into non-blank lines, each with its trailing blank lines. Leading blank lines attach to the first."""
    lines = split(ltrim(text_col, lit(_WHITE_SPACE)), _BREAK_BEFORE_CONTENT)
    leading_space = regexp_extract(text_col, r"^\s*", 0)
    return transform(
        lines,
        lambda line, index: when(index == 0, concat(leading_space, line)).otherwise(
            line
        ),
    )


def _init_suffixes(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank each suffix by its first line's ID: the minimum row ID among lines with the same 96-bit hash.

    ``tail`` hashes the whole suffix. A rank is ``open`` while its ``tail`` values differ, as only then can it split.
    """
    lines = docs.select(
        "doc_id", posexplode_outer(_split_lines("text")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE))).filter(
        "line != ''"
    )
    id_exprs = [
        "xxhash64(line) AS hash",
        "crc32(line) AS crc",
        "monotonically_increasing_id() AS number",
    ]
    lines = workspace.store(lines.selectExpr("doc_id", "line_no", *id_exprs))
    line_ids = lines.groupBy("hash", "crc").agg(
        F.min("number").alias("name"), count("*").alias("count")
    )

    desc_window = Window.partitionBy("doc_id").orderBy(desc("line_no"))
    repeated = join_with_aggregate(lines, line_ids.filter("count > 1"), ["hash", "crc"])
    repeated = repeated.withColumn(
        "stretch", col("line_no") + row_number().over(desc_window)
    )
    desc_window = desc_window.partitionBy("doc_id", "stretch")
    repeated = repeated.select(
        "doc_id",
        "stretch",
        "line_no",
        "name",
        row_number().over(desc_window).alias("length"),
    )
    repeated = workspace.store(
        repeated.withColumn(
            "tail", bit_xor(xxhash64("name", "length")).over(desc_window)
        ),
        lines,
    )
    rank_status = repeated.groupBy("name").agg(
        has_multiple_values("tail").alias("open")
    )
    return join_with_aggregate(repeated, rank_status, ["name"]).withColumn(
        "names", array("name")
    )


def _with_lookahead_rank(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the rank ``offset`` lines ``ahead`` of each unresolved suffix, and flag unfinished segments as ``needed``."""
    next_rank = when(
        col("open"), lead("name", offset, -1).over(_segment_window())
    ).otherwise(-1)
    return suffixes.withColumns(
        {
            "ahead": next_rank,
            "needed": F.max("open").over(unbounded_frame(_segment_window())),
        }
    )


def _prefix_doubling_step(suffixes: DataFrame) -> DataFrame:
    """Re-rank suffixes by (rank, lookahead rank). Pairs are aggregated first to avoid skew from frequent lines."""
    rank_pairs = suffixes.groupBy("name", "ahead").agg(
        has_multiple_values("tail").alias("still_open")
    )
    rank_pairs = rank_pairs.orderBy("name", "ahead").withColumn(
        "new_name", monotonically_increasing_id()
    )
    rank_history = when(col("open"), array_append("names", col("new_name"))).otherwise(
        col("names")
    )
    updates = {
        "name": col("new_name"),
        "names": rank_history,
        "open": col("still_open"),
    }
    return (
        suffixes.join(rank_pairs, ["name", "ahead"])
        .withColumns(updates)
        .select(suffixes.columns)
    )


def _longest_common_prefixes(
    suffixes: DataFrame, unique_suffixes: DataFrame, n_passes: int, workspace: Workspace
) -> DataFrame:
    """Compute the LCP of adjacent suffixes by binary search, advancing both when their ranks at a level match."""
    previous = unique_suffixes.selectExpr(
        "rank + 1 AS rank", "names[0] AS line_before", "first AS first_before"
    )
    adjacent_pairs = unique_suffixes.join(previous, "rank").filter(
        "names[0] = line_before"
    )
    cursors = adjacent_pairs.selectExpr(
        "rank", "0L AS lcp", "explode(array(first, first_before)) AS place"
    )
    cursors = cursors.select("rank", "lcp", "place.*")
    join_keys = ["doc_id", "line_no"]
    window = Window.partitionBy("rank")

    branching = suffixes.filter("size(names) > 1")
    for level in reversed(range(_DIRECT_LEVEL, n_passes)):
        prefix_rank = get("names", level)
        is_match = (count(prefix_rank).over(window) == 2) & (
            F.min(prefix_rank).over(window) == F.max(prefix_rank).over(window)
        )
        steps = cursors.join(branching, join_keys, "left").withColumn(
            "step", is_match.cast("int") * 2**level
        )
        cursors = workspace.store(
            steps.selectExpr(
                "rank", "lcp + step AS lcp", "doc_id", "line_no + step AS line_no"
            )
        )

    prefixes = (
        cursors.join(branching, join_keys, "left")
        .groupBy("rank", "lcp")
        .agg(collect_list("head").alias("heads"))
    )
    remainder_expr = "array_position(zip_with(get(heads, 0), get(heads, 1), (a, b) -> a <=> b), false) - 1"
    lcp_expr = f"coalesce(lcp, 0) + coalesce({remainder_expr}, 0) AS lcp"
    return unique_suffixes.join(prefixes, "rank", "left").selectExpr(
        "rank", "length", "first", lcp_expr
    )


def _find_duplicate_runs(
    suffixes: DataFrame, lcp_table: DataFrame, min_lines: int, workspace: Workspace
) -> DataFrame:
    """Return the merged duplicate ``runs`` per ``doc_id``, excluding the earliest suffix in each LCP interval."""
    block = expr(f"rank div {math.isqrt(lcp_table.count()) + 1}")
    starts_interval = (col("lcp") < min_lines).cast("long")
    lcp_table = total_before(
        lcp_table.filter(col("length") >= min_lines),
        "interval",
        starts_interval,
        block=block,
        order=["rank"],
    )
    lcp_table = workspace.store(
        lcp_table.withColumn("interval", col("interval") + starts_interval)
    )
    min_lcp = (
        F.min(when(col("lcp") >= min_lines, col("lcp"))).cast("int").alias("common")
    )
    intervals = lcp_table.groupBy("interval").agg(
        F.min("first").alias("earliest"), min_lcp
    )

    position = struct("doc_id", "line_no")
    duplicates = suffixes.join(
        join_with_aggregate(lcp_table, intervals, ["interval"]), "rank"
    ).filter(position != col("earliest"))
    length = when(position != col("first"), col("length")).otherwise(col("common"))
    duplicates = duplicates.select(
        "doc_id", col("line_no").alias("start"), (col("line_no") + length).alias("end")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn("apart", col("start") > prev_max_end).withColumn(
        "run", count_if("apart").over(doc_window)
    )
    runs = duplicates.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("runs")
    )
