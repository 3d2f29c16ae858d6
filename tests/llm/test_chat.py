"""Tests for the template compiler and conversation formatting round trips. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from hourgrid.llm.chat import (
    INSTRUCTION_FORMAT,
    ChatFormat,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from hourgrid.llm.templates import (
    ListChunk,
    Node,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from tests.llm.corpus import collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VARIABLES = {"items": ["a", "b", "c"], "user": {"name": " Kim "}, "n": 7}


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{{ 'Hi ' + user.name | trim | upper }}{{ user.missing.too }}{{ unknown }}",
            "Hi KIM",
        ),
        (
            "{% for x in items %}{{ loop.index }}{{ x }}{{ ', ' if not loop.last }}{% endfor %}",
            "1a, 2b, 3c",
        ),
        (
            "{% if n < 5 %}low{% elif n % 2 == 1 and 'b' in items %}odd{% else %}even{% endif %}",
            "odd",
        ),
        (
            "{% set n = n - 1 - 2 %}{{ n ~ items[-1] }}{{ (none or [1, 2]) | length }}",
            "4c2",
        ),
        (
            "a \n{#- note -#}\n b {{ '}}\\n\\'' }} {%- if true -%} c{% endif %}",
            "ab }}\n'c",
        ),
        ("{{ items['__class__'] }}{{ user.name.format }}{{ user.items }}", ""),
    ],
)
def test_constant_folding_preserves_rendered_output(source, expected):
    assert (
        compile_template(source, {})(**VARIABLES)
        == compile_template(source, VARIABLES)()
        == (expected, [])
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ n.__class__ }}",
        "{{ open('x') }}",
        "{{ n | attr }}",
        "{% import os %}",
        "{% if n %}",
        "{% endfor %}",
        "{{ n",
    ],
)
def test_rejects_calls_private_names_and_invalid_syntax(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_constants_and_dead_branches_are_folded_into_text():
    source = "<{{ bos ~ 1 + 2 if false else bos }}{% if more %}{{ x }}{% else %}>{% endif %}{{ x }}"
    tree = fold_constants(parse(source), {"bos": "s", "more": 0})
    assert tree.children == (
        Node("text", "<s>"),
        Node("output", children=(Node("variable", "x"),)),
    )


def test_control_strings_are_escaped_and_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_FORMAT.control_strings,
        *"\\\\<[/ \n\r$\U0001d504",
        "s>",
        "INST]",
        "\\1",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "system"]
    rows = [
        (
            *divmod(i, 4),
            rng.choice([*roles, generate_random_text()]),
            generate_random_text(),
        )
        for i in range(600)
    ]
    rows += [(150, turn, "assistant", "long " * 100_000) for turn in range(2)]
    formatted_df = format_conversations(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA)
    )

    parsed_df = formatted_df.withColumns(
        {"turns": parse_turns("text"), "loss": extract_loss_text("text", "loss_spans")}
    )
    for row in collect_sorted(parsed_df, "conv_id"):
        turns = [
            {"role": role, "text": text}
            for conv_id, _, role, text in rows
            if conv_id == row["conv_id"]
        ]
        replies = [turn["text"] for turn in turns if turn["role"] == "assistant"]
        assert (row["turns"], row["loss"]) == (turns, "".join(replies))
        assert row["text"].count("</s>") == len(row["loss_spans"]) == len(replies)


def test_concatenated_chunks_match_full_conversation(spark):
    template = """{{ messages | length }}>{% for m in messages %}{{ loop.index }}{{ messages[0].content }}
        {%- generation %}{{ m.content }}{% endgeneration %}{{ messages[loop.index0 + 1].content }}
        {{- messages[loop.index0 - 1].content }}{{ '.' if loop.last else ',' }}{% endfor %}<"""
    conversations = {0: "abcdefghij", 1: "klm", 2: "nopq"}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]

    actual = collect_sorted(
        format_conversations(
            spark.createDataFrame(rows, TURN_SCHEMA), ChatFormat(template, ()), 3
        ),
        "part",
    )

    assert len(actual) == 4 + 1 + 2
    for conv_id, texts in conversations.items():
        chunks = [row for row in actual if row["conv_id"] == conv_id]
        expected_text, _ = compile_template(template, {})(
            messages=[{"content": text} for text in texts]
        )
        assert "".join(chunk["text"] for chunk in chunks) == expected_text
        assert [
            chunk["text"][slice(*span.values())]
            for chunk in chunks
            for span in chunk["loss_spans"]
        ] == list(texts)


@pytest.mark.parametrize(
    "source", ["{{ items[5] }}", "{% for x in items %}{% endfor %}" * 2]
)
def test_raises_if_template_cannot_be_rendered_in_chunks(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})(items=ListChunk(9, range(1), {0: "a"}))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns = spark.createDataFrame(
        [*rows, (None, 0, "user", "lost")], TURN_SCHEMA
    ).withColumn("turns", lit("extra"))
    plain_format = ChatFormat(
        "{% for m in messages %}{{ m.role }}:{{ m.content }};;{% endfor %}", (";;",)
    )
    assert format_conversations(turns, plain_format).collect() == [
        (1, 0, ":;;user:a;;user:a;;user:b;;user:last;;", [])
    ]


def test_empty_input_returns_empty_result(spark):
    assert format_conversations(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()
