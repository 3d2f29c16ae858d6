"""Tests for per-source targets, sampling and curriculum ordering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit

from hourgrid.llm.mixing import mix_sources, assign_schedules_round_robin
from hourgrid.llm.queries import standard_mix
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    add_duplicate_and_null_rows,
)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Weights 5, 2, 1, 5, 2, 1 split 4,965 words. "B" hits its cap immediately; "a" only after receiving excess from "B".
    sizes_by_source = {
        "B": [4, 6],
        "a": [100] * 3,
        "b": [500, 500],
        "é": [0],
        "Ａ": [333, 667],
        None: [10] * 100,
    }
    sources = [source for source, sizes in sizes_by_source.items() for _ in sizes]
    texts = [
        generate_text(random.Random(1), size) or None
        for sizes in sizes_by_source.values()
        for size in sizes
    ]
    docs = documents(spark, texts, source=sources)

    actual = collect_sorted(standard_mix(add_duplicate_and_null_rows(docs)).usage())

    targets = {"B": 20, "a": 600, "b": 1172.5, "é": 0, "Ａ": 2000, None: 1172.5}
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(
            row["taken"] for row in actual if row["source"] == source
        ) == pytest.approx(target, abs=0.5)
    assert all(
        row["taken"] <= 2 * row["size"]
        and row["source_size"] == sum(sizes_by_source[row["source"]])
        for row in actual
    )
    positions = sorted(position for row in actual for position in row["positions"])
    assert positions == list(range(len(positions)))
    assert collect_sorted(standard_mix(docs.repartition(3)).usage()) == actual


def test_curriculum_order_follows_source_schedules(spark):
    sources = ["early", "late", "never"] * 400
    docs = documents(spark, ["one two three"] * len(sources), source=sources)
    mix = mix_sources(
        docs,
        assign_schedules_round_robin((2, 0), (0, 2), ()),
        volume=1,
        whole_documents=True,
    )

    ordered_df = mix.arrange(docs)
    rows = ordered_df.collect()

    assert ordered_df.columns == docs.columns and len(rows) == 1200
    late_counts = [
        sum(row.source == "late" for row in rows[start : start + 300])
        for start in range(0, 1200, 300)
    ]
    assert late_counts == pytest.approx([37.5, 112.5, 187.5, 262.5], abs=1.5)
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 400, 2: 400}
    assert (
        len({row.doc_id for row in [row for row in rows if row.source == "late"][:400]})
        == 400
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, ["word"], source=["a"]), array(lit(1), lit(-1)))


def test_empty_input_returns_empty_mix(spark):
    assert standard_mix(documents(spark, [], source=[])).usage().isEmpty()
