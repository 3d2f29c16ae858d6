"""Language identification with a string kernel.

Uses the blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum length, shared by
two texts, normalised so that self-similarity is 1. N-grams are hashed into a fixed number of buckets, so a batch of
texts forms a matrix and its kernel values take a single matrix multiplication.

The Nyström method represents each text by its kernel values against a small set of *landmark* texts. A one-vs-rest
ridge regression is fitted on these features for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
    xxhash64,
)

UNDETERMINED = "und"

_BATCH_TEXTS = 16
_CHUNK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(
    0x9E3779B1
)  # A prime close to 2 ** 32 divided by the golden ratio
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** slot_bits`` buckets."""

    longest: int = 4
    slot_bits: int = 16

    def presence(self, texts: list[str]) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the hash buckets of all its n-grams."""
        matrix = np.zeros((len(texts), 1 << self.slot_bits), bool)
        for row, text in zip(matrix, texts):
            text = f" {text.lower()} "
            for start in range(0, len(text), _CHUNK_CHARS):
                chunk = text[start : start + _CHUNK_CHARS + self.longest - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                    row[(hashes >> 32 - self.slot_bits).astype(np.intp)] = True
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of ``weights`` per language.

    Weights are precomputed as coefficients times landmark presence, so scoring cost is independent of landmark count.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and regression score, clipped to [0, 1]. Ties go to the first language."""
        scores = _kernel(self.spectrum.presence(texts), self.weights)
        return np.array(self.languages)[scores.argmax(axis=1)], scores.max(axis=1).clip(
            0, 1
        ).round(4)


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 2000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of up to ``max_examples`` rows, balanced across languages.

    Sampling is hash-based, so reruns produce the same model and duplicate examples count once. Rows with a null
    ``lang`` or no letters are ignored. If there are no valid examples, the model has no languages.
    """
    examples = _balanced_sample(labelled_docs, max_examples)

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                np.packbits(spectrum.presence([text.as_py()])).tobytes()
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(bits, pa.binary())
            )

    def fit_weights(features: pa.Table) -> pa.Table:
        features = features.sort_by([("turn", "ascending"), ("lang", "ascending")])
        bits = np.stack(
            [np.frombuffer(row, np.uint8) for row in features["bits"].to_pylist()]
        )
        labels = features["lang"].combine_chunks().dictionary_encode()
        weights = _fit_nystrom_ridge(
            bits,
            np.eye(len(labels.dictionary))[labels.indices.to_numpy()],
            n_landmarks,
            ridge,
        )
        return pa.table(
            {"lang": labels.dictionary, "weights": [row.tobytes() for row in weights]}
        )

    # Fitting runs in a single task. The sample size is bounded and each example uses a fixed number of bits.
    features = examples.mapInArrow(pack_features, "lang string, turn int, bits binary")
    fitted = sorted(
        features.groupBy()
        .applyInArrow(fit_weights, "lang string, weights binary")
        .collect()
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in fitted), np.float32
    ).reshape(-1, 1 << spectrum.slot_bits)
    return LanguageModel(spectrum, tuple(row.lang for row in fitted), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``lang_pred`` and ``score`` (0 to 1), using the full ``text`` as the only input.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    All rows, including duplicates, and all other columns are preserved.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    hasher, labels = model.spectrum, model.languages
    weights = docs.sparkSession.sparkContext.broadcast(
        model.weights
    )  # Buckets x languages, regardless of corpus size

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(texts.is_valid())
        local_model = LanguageModel(hasher, labels, weights.value)
        for start in range(0, len(valid_indices), _BATCH_TEXTS):
            indices = valid_indices[start : start + _BATCH_TEXTS]
            languages[indices], scores[indices] = local_model.predict(
                texts.take(indices).to_pylist()
            )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    prediction = predict(_text_with_letters())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Return the unmodified rows whose text scores at least ``min_score`` for one of the model's languages.

    If the model has no languages, only rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_text_with_letters().isNotNull())
    scored = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _text_with_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _balanced_sample(labelled_docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct examples round-robin by language, returning ``lang``, ``turn`` and ``text``."""
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), _text_with_letters().alias("text")
    ).dropna()
    valid_docs = valid_docs.withColumn("draw", xxhash64("text", "lang"))
    hashes = valid_docs.select("lang", "draw").distinct()
    lang_counts = (
        hashes.groupBy("lang").count().orderBy(desc("count"), "lang").limit(size)
    )
    # Estimate rank as hash quantile times the language's example count, so only top candidates need exact ranking.
    estimated_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = (
        hashes.join(broadcast(lang_counts), "lang")
        .orderBy(estimated_rank, "draw")
        .limit(2 * size + 100)
    )
    ranked = candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled_keys = broadcast(ranked.orderBy("turn", "lang").limit(size))
    return (
        valid_docs.join(sampled_keys, ["lang", "draw"])
        .select("lang", "turn", "text")
        .distinct()
    )


def _kernel(presence: np.ndarray, scaled_rows: np.ndarray) -> np.ndarray:
    """Return the dot product of each L2-normalised presence row with each of ``scaled_rows``."""
    nonzero_counts = np.array([np.count_nonzero(row) for row in presence])
    return (presence.astype(np.float32) @ scaled_rows.T) / np.sqrt(nonzero_counts)[
        :, None
    ]


def _fit_nystrom_ridge(
    bits: np.ndarray, targets: np.ndarray, n_landmarks: int, ridge: float
) -> np.ndarray:
    """Fit a ridge regression on bit-packed presence rows, using the first ``n_landmarks`` as landmarks."""
    basis = np.unpackbits(bits[:n_landmarks], axis=1).astype(np.float32)
    basis /= np.sqrt(basis.sum(axis=1, keepdims=True))
    batches = np.array_split(bits, 1 + len(bits) // 128)
    kernel = np.concatenate(
        [_kernel(np.unpackbits(batch, axis=1), basis) for batch in batches]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: len(basis)])
    above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = kernel @ whitening
    coefficients = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    return (whitening @ coefficients).T.astype(np.float32) @ basis
