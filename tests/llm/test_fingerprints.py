"""Tests for I-Match signatures against term sets computed in pure Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from hourgrid.llm.fingerprints import (
    build_lexicon,
    format_fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text


def test_fingerprints_match_iff_lexicon_terms_match(spark):
    rng = random.Random(1)
    texts = [f"the {generate_text(rng, 30, vocabulary=400)}" for _ in range(80)]
    near_duplicates = [
        ", ".join(reversed(text.upper().split()[1:] * 2)) + f" typo{n}"
        for n, text in enumerate(texts[:10])
    ]
    texts += [
        *near_duplicates,
        "the " * 100_000 + texts[0],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    term_sets = [
        set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))
        for text in texts
    ]
    doc_frequencies = Counter(term for terms in term_sets for term in terms)
    expected_terms = {
        term
        for term, count in doc_frequencies.items()
        if 0.2 <= math.log(len(texts) / count, len(texts)) <= 0.8
    }
    docs = documents(spark, texts)

    lexicon = build_lexicon(docs)
    actual = collect_sorted(
        with_fingerprint(docs, lexicon).withColumn(
            "written", format_fingerprint("signatures")
        )
    )

    assert (
        lexicon.terms.count() == len(expected_terms)
        and actual[0]["written"] == actual[80]["written"] == actual[90]["written"]
    )
    dedup_keys = [
        terms & expected_terms or text or "" for terms, text in zip(term_sets, texts)
    ]
    for (left_key, left), (right_key, right) in combinations(
        zip(dedup_keys, actual), 2
    ):
        assert (left_key == right_key) == (left["written"] == right["written"])
    no_broadcast_df = with_fingerprint(docs, build_lexicon(docs, max_broadcast_terms=0))
    assert (
        collect_sorted(
            no_broadcast_df.withColumn("written", format_fingerprint("signatures"))
        )
        == actual
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 120, vocabulary=3000) for _ in range(200)]
    edit_counts = [0, 3, 40, 120] * 50
    edited_texts = [
        " ".join([*text.split()[n:], generate_text(rng, n, vocabulary=3000)])
        for text, n in zip(texts, edit_counts)
    ]
    docs = documents(spark, texts, other=edited_texts)
    lexicon = build_lexicon(docs)
    fingerprinted_df = with_fingerprint(
        with_fingerprint(docs, lexicon), lexicon, text="other", name="size"
    )
    similarities = [
        row["near"]
        for row in collect_sorted(
            fingerprinted_df.withColumn(
                "near", fingerprint_similarity("signatures", "size")
            )
        )
    ]
    identical, lightly_edited, heavily_edited, unrelated = np.reshape(
        similarities, (50, 4)
    ).mean(axis=0)
    assert (
        identical == 1
        and lightly_edited > 0.5 > heavily_edited > 0.1
        and unrelated < 0.01
    )


def test_handles_empty_input_and_preserves_null_or_duplicate_ids(spark):
    empty_df = documents(spark, [])
    lexicon = build_lexicon(empty_df)
    assert with_fingerprint(empty_df, lexicon).isEmpty()
    assert (
        len(
            with_fingerprint(
                documents(spark, ["a"] * 3, ids=[1, 1, None]), lexicon
            ).collect()
        )
        == 3
    )
