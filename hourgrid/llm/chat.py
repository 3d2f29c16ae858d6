"""Format conversations as training text, with a loss mask over the assistant's responses.

Messages are escaped before rendering to prevent control string injection: a backslash is inserted after the first
character of every control string in a role or text, and existing backslashes are doubled. The escaped value contains
no control strings, and removing the escape backslashes restores the original.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from hourgrid.llm.tables import join_with_aggregate, number_rows
from hourgrid.llm.templates import ListChunk, compile_template
from hourgrid.storage.scratch import materialize

_FORMATTED_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PARTS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages``, each with a ``role`` and ``content``, and the control strings it emits."""

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def escaper(self) -> Callable[[str], str]:
        if any(len(marker) < 2 or "\\" in marker for marker in self.control_strings):
            raise ValueError(
                "A control string needs at least two characters, none of them a backslash"
            )
        prefix_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        ]
        return partial(re.compile("|".join([r"\\", *prefix_patterns])).sub, r"\g<0>\\")


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' ~ message.content ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' -%}
                [REPLY] {% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT] {{ message.content }} [/ROLE]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[REPLY] {% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)
# Matches one INSTRUCTION_FORMAT turn. Capture groups: user text, assistant text, any other role, and that role's text.
_INSTRUCTION_TURN_PATTERN = r"(?s)\[INST\] (.*?) \[/INST\]|\[REPLY\] (.*?)</s>|\[ROLE\](.*?)\[TEXT\] (.*?) \[/ROLE\]"


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = 512,
) -> DataFrame:
    """Apply the chat template to the ``role`` and ``text`` columns, grouped by ``conv_id`` and ordered by ``turn``.

    Returns ``conv_id``, ``part``, the formatted ``text`` and its ``loss_spans`` in code points (0-based ``start``,
    exclusive ``end``). A conversation with up to ``turns_per_part`` turns produces one row, with ``part`` 0. Longer
    ones are split into parts that are rendered in parallel and concatenate to the full text. Splitting raises an error
    unless the template loops over ``messages`` only once and accesses only the first, last and adjacent messages.

    A null role or text is treated as empty, and text is never truncated. Rows with a null ``turn`` sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored. Empty input produces empty output.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = chat_format.escaper()

    def render_part(row: dict) -> tuple[str, list[tuple[int, int]]]:
        messages = [
            {"role": escape(turn["role"]), "content": escape(turn["text"])}
            for turn in row["turns"]
        ]
        if row.get("indexes"):
            part_range = range(row["size"])[row["part"] * turns_per_part :][
                :turns_per_part
            ]
            messages = ListChunk(
                row["size"], part_range, dict(zip(row["indexes"], messages))
            )
        return render(messages=messages)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH)
                texts, spans = zip(*map(render_part, chunk.to_pylist()))
                rendered = {"text": texts, "loss_spans": pa.array(spans, _SPANS_TYPE)}
                yield pa.record_batch(
                    {"conv_id": chunk["conv_id"], "part": chunk["part"], **rendered}
                )

    role, text = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    turn = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"), turn.alias("turn")
    )
    return _split_conversations(turns, turns_per_part).mapInArrow(
        format_batches, _FORMATTED_SCHEMA
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column | str) -> Column:
    """Parse text in :data:`INSTRUCTION_FORMAT` back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        prompt, response, other_role, other_text = (
            regexp_extract(turn, _INSTRUCTION_TURN_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        known_role = when(turn.startswith("[INST]"), "user").when(
            turn.startswith("[REPLY]"), "assistant"
        )
        content = (
            when(known_role == "user", prompt)
            .when(known_role == "assistant", response)
            .otherwise(other_text)
        )
        return struct(
            coalesce(known_role, unescape(other_role)).alias("role"),
            unescape(content).alias("text"),
        )

    return transform(
        regexp_extract_all(text, lit(_INSTRUCTION_TURN_PATTERN), 0), parse_turn
    )


def extract_loss_text(text: str, spans: str) -> Column:
    """Return the text covered by the loss mask, concatenated without separators and unescaped."""
    parts = transform(
        spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(parts, ""))


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation part with its ``turns``.

    Unsplit conversations have sorted turns. Parts of long conversations instead give the turn order in ``indexes``,
    along with the conversation's total turn count in ``size``.
    """

    def collect_single_part(df: DataFrame) -> DataFrame:
        sorted_turns = sort_array(collect_list("turn")).alias("turns")
        return df.groupBy("conv_id").agg(
            sorted_turns, lit(0).cast("long").alias("part")
        )

    long_convs = turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    if long_convs.isEmpty():
        return collect_single_part(turns)
    materialize_fn = partial(materialize, label="long-conversations")
    numbered_df = number_rows(
        join_with_aggregate(turns, long_convs, ["conv_id"], "semi"),
        "position",
        ["conv_id", "turn"],
        materialize_fn,
    )
    conv_stats = numbered_df.groupBy("conv_id").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    indexed_df = join_with_aggregate(numbered_df, conv_stats, ["conv_id"]).withColumn(
        "index", expr("position - first")
    )
    # Replicate the first and last turns to every part, and every other turn to the parts of its adjacent turns.
    context_range = expr(
        "IF(index IN (0, size - 1), array(0, size - 1), array(index - 1, index + 1))"
    )
    part_ids = explode(
        expr(f"sequence(reach[0] div {turns_per_part}, reach[1] div {turns_per_part})")
    )
    turns_by_part = (
        indexed_df.withColumn("reach", context_range)
        .withColumn("part", part_ids)
        .groupBy("conv_id", "part", "size")
    )
    turns_by_part = turns_by_part.agg(
        collect_list(struct("index", "turn")).alias("members")
    )
    split_df = turns_by_part.selectExpr(
        "conv_id", "part", "size", "members.index AS indexes", "members.turn AS turns"
    )
    return collect_single_part(
        join_with_aggregate(turns, long_convs, ["conv_id"], "anti")
    ).unionByName(split_df, allowMissingColumns=True)
