"""Tests that each corpus pipeline stage's output propagates to the next stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hourgrid.storage.scratch import materialize
from tests.llm.corpus import (
    collect_sorted,
    documents,
    apply_random_edits,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tiny_data):
    source_rows = pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    lang_by_line = {
        line: row["lang"]
        for row in source_rows[:60]
        for line in row["text"].split("\n")
        if len(line.split()) > 100
    }
    unique_lines = list({line[:40]: line for line in lang_by_line}.values())[:30]
    footer = "\nThe first line of a footer.\nAnd the second of it."
    texts = [*unique_lines[:28], unique_lines[28] + footer, unique_lines[29] + footer]
    texts += [
        None,
        "12345 !!!",
        texts[28],
        apply_random_edits(random.Random(1), unique_lines[0], 1),
        unique_lines[1],
    ]
    labels = {
        "lang": [*map(lang_by_line.get, unique_lines), *[None] * 5],
        "source": ["a", "b", "c", "d", None] * 7,
    }
    docs = documents(spark, texts, **labels).withColumn(
        "n_chars", length("text").cast("long")
    )

    results = {}
    df = docs.union(docs.limit(2)).union(docs.limit(1).withColumn("doc_id", lit(None)))
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == docs.dtypes
        df = materialize(stage(spark, df, tiny_data), name)
        results[name] = df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert set(id_counts["language_id"]) == {*range(30), 32, 33, 34, None}
    assert id_counts["line_dedup"] == Counter([*range(30), 33])
    deduplicated = {
        row.doc_id: (row.text, row.n_chars, row.n_removed)
        for row in results["near_dedup"]
    }
    assert deduplicated == {
        doc_id: (text, len(text), "extra")
        for doc_id, text in enumerate([*texts[:29], unique_lines[29]])
    }
    assert max(id_counts["mixing"].values()) == 2 and all(
        row.text == deduplicated[row.doc_id][0] for row in results["mixing"]
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )


def test_line_dedup_drops_single_line_duplicate_and_removes_shared_line(
    spark, tiny_data
):
    rng = random.Random(2)
    single_line_text = generate_text(rng, 680)
    shared_line = generate_text(rng, 60)
    texts = [
        single_line_text,
        single_line_text,
        f"one\n{shared_line}\ntwo",
        f"three\n{shared_line}\nfour",
    ]
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))

    actual = collect_sorted(
        corpus_pipeline.delete_repeated_lines(spark, docs, tiny_data)
    )

    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [(0, single_line_text), (2, texts[2]), (3, "three\nfour")]
    ]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in actual] == expected


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    empty_df = documents(spark, [], lang=[], source=[]).withColumn(
        "n_chars", lit(0).cast("long")
    )
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
