"""Tests for the line-level suffix array and duplicate run removal against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise, takewhile
from os.path import commonprefix

from hourgrid.llm import queries
from hourgrid.llm.line_dedup import line_suffix_array, remove_repeated_lines
from hourgrid.storage.scratch import Workspace
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    find_flagged_spans,
    add_duplicate_and_null_rows,
)


def generate_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    lines_by_doc = [
        [
            rng.choice([*"aaaabbbc", f"u{rng.random()}"])
            for _ in range(rng.randint(1, 14))
        ]
        for _ in range(40)
    ]
    return ["\n".join(lines) for lines in [*lines_by_doc, *lines_by_doc[:3], ["z"] * 7]]


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    texts = [*generate_texts(1), "y\n" * 200 + "a"]
    lines_by_doc = [text.split("\n") for text in texts]
    line_counts = Counter(line for lines in lines_by_doc for line in lines)
    with Workspace(spark, "suffixes") as workspace:
        suffixes, groups = (
            collect_sorted(df, "rank")
            for df in line_suffix_array(documents(spark, texts), workspace)
        )

    full_suffixes = (lines_by_doc[row["doc_id"]][row["line_no"] :] for row in suffixes)
    suffix_array = [
        tuple(takewhile(lambda line: line_counts[line] > 1, suffix))
        for suffix in full_suffixes
    ]
    alphabet = list(dict.fromkeys(suffix[0] for suffix in suffix_array))
    distinct_suffixes = list(dict.fromkeys(suffix_array))
    assert len(suffix_array) == sum(
        count for count in line_counts.values() if count > 1
    )
    assert suffix_array == sorted(
        suffix_array, key=lambda suffix: [alphabet.index(line) for line in suffix]
    )
    assert [row["rank"] for row in suffixes] == [
        distinct_suffixes.index(suffix) for suffix in suffix_array
    ]
    assert [row["lcp"] for row in groups] == [
        len(commonprefix(pair)) for pair in pairwise([(), *distinct_suffixes])
    ]


def test_removes_duplicate_runs_after_first_occurrence(spark):
    texts = generate_texts(2)
    seen = set()
    expected = []
    for lines in (text.split("\n") for text in texts):
        removed_mask = [False] * len(lines)
        for i in range(len(lines) - 2):
            if (run := tuple(lines[i : i + 3])) in seen:
                removed_mask[i : i + 3] = [True] * 3
            seen.add(run)
        deduped_text = "\n".join(
            line for line, is_removed in zip(lines, removed_mask) if not is_removed
        )
        expected.append(
            (
                deduped_text,
                len(lines),
                sum(removed_mask),
                find_flagged_spans(removed_mask),
                "extra",
            )
        )

    actual = collect_sorted(
        remove_repeated_lines(
            add_duplicate_and_null_rows(documents(spark, texts)), min_lines=3
        )
    )

    assert [
        (row["text"], row["n_lines"], row["n_removed"], row["runs"], row["row"])
        for row in actual
    ] == expected


def test_query_removes_duplicate_lines_after_first_occurrence(spark, tmp_path):
    rng, seen, expected = random.Random(3), set(), []
    full_text = generate_text(rng, 680)
    passage = generate_text(rng, 60)
    texts = [
        full_text,
        full_text,
        f"one\n{passage}\ntwo",
        f"three\n{passage}\nfour",
        *generate_texts(3),
    ]
    for lines in (text.split("\n") for text in texts):
        removed_mask = [
            line in seen or line in lines[:i] for i, line in enumerate(lines)
        ]
        seen.update(lines)
        deduped_text = "\n".join(
            line for line, is_removed in zip(lines, removed_mask) if not is_removed
        )
        expected.append(
            (deduped_text, sum(removed_mask), find_flagged_spans(removed_mask))
        )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_sorted(queries.deduplicated_lines(spark, str(tmp_path)))

    assert [row["text"] for row in actual[:4]] == [
        full_text,
        "",
        texts[2],
        "three\nfour",
    ]
    assert [(row["text"], row["n_removed"], row["runs"]) for row in actual] == expected


def test_handles_blank_lines_null_texts_and_long_duplicates(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    cases = {
        "\n\nmenu\nhome\nfirst": "\n\nmenu\nhome\nfirst",
        "\n second\n\n  menu\r\n \r\nhome\n\nlast\n": "\n second\n\nlast\n",
        "menu\n\nalone": "alone",
        None: None,
        "": "",
        " \n\n": " \n\n",
        long_text: long_text,
        f"{long_text}\n": "",
    }
    deduped_df = remove_repeated_lines(documents(spark, list(cases)))
    actual = collect_sorted(deduped_df)
    assert [row["text"] for row in actual] == list(cases.values())
    assert [row["n_lines"] for row in actual] == [3, 4, 2, 0, 0, 0, 20_000, 20_000]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
