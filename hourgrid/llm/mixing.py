"""Mix sources according to target weights that change over the course of training.

A source's *schedule* is an array of non-negative weights at equally spaced times, from the start of training (0) to
its end (1), with linear interpolation in between. Its integral is the source's overall weight, which determines how
many words the source contributes. Its running integral is the cumulative demand: the fraction of those words that
should have been sampled by each time.

A source's documents are sampled in the same pseudo-random order in every epoch. Inverting the cumulative demand at a
document's offset in that order gives its scheduled time, and a range sort on that time gives the training order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exists,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hourgrid.llm.tables import (
    WORD_PATTERN,
    hash_join_on_doc_id,
    hash_block,
    number_rows,
    deduplicate_by_key,
    total_before,
)
from hourgrid.storage.scratch import Workspace, materialize


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan and its training order.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, and its source's ``source_size`` and
    ``target``. ``draws`` has one row per sample of a document: ``doc_id``, ``epoch``, the number of leading words
    ``taken``, the scheduled ``time`` and the zero-based ``position`` in the training order.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the total words ``taken`` across epochs and the ``positions`` of their samples."""
        positions = sort_array(collect_list("position"))
        usage_by_doc = self.draws.groupBy("doc_id").agg(
            F.sum("taken").alias("taken"), positions.alias("positions")
        )
        defaults = {
            "taken": coalesce("taken", lit(0)),
            "positions": coalesce("positions", array()),
        }
        return self.documents.join(usage_by_doc, "doc_id", "left").withColumns(defaults)

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` unchanged, once per sample and in training order."""
        rows = deduplicate_by_key(docs, "doc_id", "text").select(
            "doc_id", struct("*").alias("row")
        )
        return (
            hash_join_on_doc_id(rows, self.draws.select("doc_id", "position"))
            .orderBy("position")
            .select("row.*")
        )


def assign_schedules_round_robin(*schedules: Sequence[float]) -> Column:
    """Assign schedules to sources round-robin by ``source_rank``."""
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return choices[(col("source_rank") % len(schedules)).cast("int")]


def mix_sources(
    docs: DataFrame,
    schedule: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    whole_documents: bool = False,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus's word count.

    ``schedule`` is an expression over ``source`` and ``source_rank``, the source's zero-based rank in code-point
    order. Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by
    weight. A source's last sample is truncated to match its target word count exactly. With ``whole_documents`` it is
    instead included in full if at least half of it fits within the target.

    A null source is treated as a separate source and ranks last. A source with a null, empty or zero schedule is not
    sampled. Null or blank text has size 0 and is never sampled. Ties in scheduled time are broken by source. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Other columns
    are ignored, empty input produces an empty mix, and the result is deterministic.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError(
            "The volume cannot be negative, and the epochs must be positive"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.store(
            deduplicate_by_key(docs, "doc_id", "text").select(
                "doc_id", "source", word_count.alias("size")
            )
        )
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        sources = number_rows(
            sources, "source_rank", [asc_nulls_last("source")], workspace.store
        )
        sources = workspace.store(
            _integrate_schedules(sources, schedule).withColumn(
                "limit", col("source_size") * max_epochs
            )
        )

        any_invalid_weight = bool_or(
            exists(
                "schedule",
                lambda weight: ~coalesce(weight.between(0, 1e300), lit(False)),
            )
        )
        total_words, max_source_docs, is_invalid = sources.agg(
            F.sum("source_size"), F.max("documents"), any_invalid_weight
        ).first()
        if is_invalid:
            raise ValueError("A schedule's weights must be finite and not negative")
        target = least(
            "limit",
            col("weight")
            * _solve_words_per_weight(sources, volume * (total_words or 0)),
        )
        targets = sources.withColumn("target", target).withColumnRenamed(
            "source", "name"
        )

        queue = doc_sizes.join(targets, col("source").eqNullSafe(col("name")))
        queue = queue.withColumn("lot", xxhash64("doc_id", lit(seed)))
        block = hash_block(col("lot"), max_source_docs or 0)
        sort_keys = ["lot", "doc_id"]
        queue = total_before(
            queue,
            "ahead",
            col("size"),
            within=["source_rank"],
            block=block,
            order=sort_keys,
        )
        queue = materialize(
            queue.drop("name", "documents", "limit", "lot"), "mix-queue"
        )

    samples = _with_scheduled_time(
        _sample_documents(queue, max_epochs, whole_documents)
    )
    samples = number_rows(
        samples,
        "position",
        ["time", "source_rank", "start"],
        partial(materialize, label="mix-order"),
    )
    return MixPlan(
        queue.select("doc_id", "source", "size", "source_size", "target"),
        samples.select("doc_id", "epoch", "taken", "time", "position"),
    )


def _integrate_schedules(sources: DataFrame, schedule: Column) -> DataFrame:
    """Add the ``schedule`` with at least two knots, the cumulative ``demand`` per knot, and the overall ``weight``."""
    knots = schedule.cast("array<double>")
    constant_schedule = array_repeat(coalesce(get(knots, 0), lit(0.0)), 2)
    demand = expr(
        """aggregate(sequence(1, size(schedule) - 1), array(0D), (sums, knot) ->
             array_append(sums, sums[knot - 1] + (schedule[knot - 1] + schedule[knot]) / 2 / (size(schedule) - 1)))"""
    )
    sources = sources.withColumn(
        "schedule", when(size(knots) > 1, knots).otherwise(constant_schedule)
    )
    return sources.withColumn("demand", demand).withColumn(
        "weight", element_at("demand", -1)
    )


def _solve_words_per_weight(sources: DataFrame, target_words: float) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The rate increases until uncapped sources cover the shortfall of the capped ones. Each step caps another source.
    """
    rate = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("limit") <= col("weight") * rate)
        totals = F.sum(when(is_capped, col("limit"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*totals).first()
        if (
            not uncapped_weight
            or (next_rate := (target_words - (capped_words or 0)) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate


def _sample_documents(
    queue: DataFrame, max_epochs: float, whole_documents: bool
) -> DataFrame:
    """Return one row per sample, with its ``start`` word offset within the source and the number of words ``taken``."""
    samples = queue.withColumn(
        "epoch", explode(sequence(lit(0), lit(math.ceil(max_epochs) - 1)))
    )
    samples = samples.withColumn(
        "start", col("epoch") * col("source_size") + col("ahead")
    )
    words_in_budget = least("size", F.round("target").cast("long") - col("start"))
    sampled_words = (
        when(2 * words_in_budget >= col("size"), col("size"))
        if whole_documents
        else words_in_budget
    )
    return samples.withColumn("taken", sampled_words).filter("taken > 0")


def _with_scheduled_time(samples: DataFrame) -> DataFrame:
    """Add the ``time`` at which the cumulative demand reaches each sample's midpoint.

    At fraction ``x`` of the interval between two knots, the demand is ``rate * x + slope * x * x / 2``. The quadratic
    is solved in the form that remains exact when the slope is zero.
    """
    samples = samples.withColumn(
        "due", expr("weight * least((start + taken / 2) / round(target), 1)")
    )
    samples = samples.withColumn(
        "knot", expr("greatest(size(filter(demand, reached -> reached < due)) - 1, 0)")
    )
    samples = samples.withColumns(
        {
            "rest": expr("(due - demand[knot]) * (size(schedule) - 1)"),
            "rate": expr("schedule[knot]"),
            "slope": expr("schedule[knot + 1] - schedule[knot]"),
        }
    )
    fraction = expr(
        "coalesce(try_divide(2 * rest, rate + sqrt(greatest(rate * rate + 2 * slope * rest, 0))), 0)"
    )
    time = (col("knot") + fraction) / (size("schedule") - 1)
    return samples.select(
        "doc_id", "epoch", "taken", "source_rank", "start", time.alias("time")
    )
