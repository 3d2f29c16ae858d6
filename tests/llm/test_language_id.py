"""Tests for the string kernel, kernel ridge regression and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from hourgrid.llm import queries
from hourgrid.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from hourgrid.llm.tables import read_table
from tests.llm.corpus import collect_sorted, documents

EXAMPLES = {
    "the cat and the dog": "en",
    "with this and that": "en",
    "der Hund und die Katze": "de",
    "für sich": "de",
}


def cosine_similarity(left: str, right: str) -> float:
    a, b = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text))}
        for text in (f" {left} ", f" {right} ")
    )
    return len(a & b) / (len(a) * len(b)) ** 0.5


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [*EXAMPLES] * 2 + [None, "123", "unlabelled"]
    languages = [*EXAMPLES.values()] * 2 + ["xx", "xx", None]
    return documents(spark, texts, lang=languages)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    labelled,
):
    model = fit_language_model(labelled, ridge=0.1, spectrum=NgramHasher(slot_bits=22))
    texts = [text.lower() for text in EXAMPLES]
    gram = np.array([[cosine_similarity(a, b) for b in texts] for a in texts])
    weights = np.linalg.solve(
        gram + 0.1 * np.eye(4), [language == "de" for language in EXAMPLES.values()]
    )
    languages, scores = model.predict(["Die Hunde"])
    assert model.languages == ("de", "en") and languages[0] == "de"
    assert scores[0] == pytest.approx(
        weights @ [cosine_similarity("die hunde", text) for text in texts], abs=1e-3
    )


def test_accuracy_on_held_out_documents(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    predictions = collect_sorted(
        queries.predicted_languages(spark, small_data).join(docs, "doc_id")
    )
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in predictions
    ]
    assert (
        np.mean(
            [row["lang"] == row["lang_pred"] for row in predictions if row["held_out"]]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, labelled
):
    model = fit_language_model(labelled, max_examples=2)
    texts = [
        None,
        "",
        "1 + 2",
        "7" * 600_000 + " ".join(list(EXAMPLES)[:2]),
        "日本語の文章ですがここでは知られていない言語です",
    ]
    docs = documents(spark, texts + texts[3:4], ids=[0, 1, 2, 3, 4, None])
    predictions = collect_sorted(identify_languages(docs, model))
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0)
    ] * 3 and predictions[3]["lang_pred"] == "en"
    assert (
        collect_sorted(filter_by_language_score(docs, model))
        == collect_sorted(docs)[3::2]
    )


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert {row.lang_pred for row in identify_languages(labelled, model).collect()} == {
        "und"
    }
    assert filter_by_language_score(labelled, model).count() == 9
    assert identify_languages(labelled.limit(0), fit_language_model(labelled)).isEmpty()
