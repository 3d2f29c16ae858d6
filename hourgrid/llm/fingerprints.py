"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kołcz, Chowdhury and Alspector 2004).

The *lexicon* contains terms with mid-range inverse document frequency (IDF): common terms are not discriminative, and
rare ones are mostly typos and serial numbers. A *signature* is the hash of a document's sorted, distinct lexicon
terms. Changing a single term changes the hash, so additional signatures are computed over random lexicon subsets.

The subsets decrease in size. Large subsets tolerate only small edits and rarely produce false positives, while small
ones still match after heavy edits. The fraction of matching signatures therefore serves as a similarity score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from hourgrid.llm import arrays
from hourgrid.llm.tables import to_utf8_bytes
from hourgrid.storage.scratch import materialize

_SIGNATURES_TYPE = "array<long>"
_SUBSETS_PER_HALVING = 3


@dataclass(frozen=True)
class Lexicon:
    """Selected term hashes as a DataFrame and, if small enough, as a sorted broadcast array."""

    terms: DataFrame
    shared: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    idf_range: tuple[float, float] = (0.2, 0.8),
    max_broadcast_terms: int = 4_000_000,
) -> Lexicon:
    """Build a lexicon of terms whose normalised IDF, ``ln(n_docs / doc_freq) / ln(n_docs)``, is in ``idf_range``.

    Terms are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Null text is treated as empty,
    and all rows are counted, including duplicates. A lexicon larger than ``max_broadcast_terms`` is joined instead of
    broadcast, with the same results.
    """
    n_docs, (min_idf, max_idf) = docs.count(), idf_range
    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        _count_terms, "term long, rows long"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(F.sum("rows").alias("rows"))
    in_idf_range = col("rows").between(
        n_docs ** (1 - max_idf) - 1e-9, n_docs ** (1 - min_idf) + 1e-9
    )
    terms = materialize(doc_frequencies.filter(in_idf_range).select("term"), "lexicon")
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()["term"].to_numpy())
        ),
    )


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    name: str = "signatures",
    n_subsets: int = 32,
) -> DataFrame:
    """Add an array of signatures of the entire text: one for the full lexicon, then one for each smaller subset.

    A signature is null if the text has no terms in that subset. Text with no lexicon terms, including null or empty
    text, falls back to a hash of its bytes and matches only exact duplicates. All rows, including duplicates, and all
    other columns are preserved. The column ``name`` is overwritten if it exists.
    """
    text_hash = xxhash64(to_utf8_bytes(text))
    if (broadcast_terms := lexicon.shared) is None:
        return _with_joined_fingerprint(docs, lexicon.terms, text, name, n_subsets)

    @arrow_udf(_SIGNATURES_TYPE)
    def compute_fingerprints(texts: pa.Array, fallback_hashes: pa.Array) -> pa.Array:
        results = []
        for chunk in arrays.chunk_slices(texts):
            terms, offsets = _distinct_terms(texts[chunk])
            encoded = pa.array(terms).dictionary_encode()
            in_lexicon = _contains(
                broadcast_terms.value, encoded.dictionary.to_numpy()
            )[encoded.indices.to_numpy()]
            results.append(
                _compute_signatures(
                    terms[in_lexicon],
                    arrays.counts_to_offsets(in_lexicon)[offsets],
                    fallback_hashes[chunk],
                    n_subsets,
                )
            )
        return pa.concat_arrays(results)

    return docs.withColumn(name, compute_fingerprints(to_utf8_bytes(text), text_hash))


def format_fingerprint(signatures: Column | str) -> Column:
    """Format signatures as a colon-separated hex string, with empty fields for nulls."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _with_joined_fingerprint(
    docs: DataFrame, lexicon: DataFrame, text: str, name: str, n_subsets: int
) -> DataFrame:
    @arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                arrays.to_lists(*_distinct_terms(texts[chunk]))
                for chunk in arrays.chunk_slices(texts)
            ]
        )

    @arrow_udf(_SIGNATURES_TYPE)
    def compute_fingerprints(terms: pa.Array, fallback_hashes: pa.Array) -> pa.Array:
        return _compute_signatures(
            *arrays.from_lists(terms), fallback_hashes, n_subsets
        )

    # Generated IDs are stable only once materialized. Unlike a text hash, they avoid skew from duplicate texts.
    docs_with_ids = docs.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )
    rows = materialize(docs_with_ids, "texts")
    text_bytes = to_utf8_bytes(f"row.{text}")
    matched_terms = rows.select(
        "number", explode(extract_terms(text_bytes)).alias("term")
    ).join(lexicon, "term", "semi")
    terms_by_row = matched_terms.groupBy("number").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    output_row = col("row").withField(
        name, compute_fingerprints("terms", xxhash64(text_bytes))
    )
    return (
        rows.join(terms_by_row, "number", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct term hashes as a flat array with row offsets."""
    data, offsets = arrays.from_binary(texts)
    data = arrays.lower_ascii(data)
    is_term_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    starts, ends, offsets = arrays.find_runs(is_term_byte, offsets)
    return arrays.distinct_per_row(
        arrays.hash_ranges(data, starts, ends).view(np.int64), offsets
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [
            _distinct_terms(chunk["text"])[0] for chunk in arrays.iter_chunks([batch])
        ]
        yield pa.record_batch(
            list(np.unique(np.concatenate(terms), return_counts=True)), ["term", "rows"]
        )


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def _compute_signatures(
    terms: np.ndarray, offsets: np.ndarray, fallback_hashes: pa.Array, n_subsets: int
) -> pa.Array:
    """Hash each row's terms within every lexicon subset. Subset membership is determined by the term's hash."""
    signatures = np.zeros((len(offsets) - 1, n_subsets), np.uint64)
    null_mask = np.zeros(signatures.shape, bool)
    encoded = pa.array(terms).dictionary_encode()
    unique_terms = encoded.dictionary.to_numpy().view(np.uint64)
    indices = encoded.indices.to_numpy().astype(np.intp)
    for subset in range(n_subsets):
        sample_rate = 2 ** (-subset / _SUBSETS_PER_HALVING)
        sampled = np.flatnonzero(
            (arrays.rehash(unique_terms, subset) >> 32 < int(sample_rate * 2**32))[
                indices
            ]
        )
        buffer, byte_offsets = terms[
            sampled
        ].tobytes(), terms.itemsize * np.searchsorted(sampled, offsets)
        signatures[:, subset] = [
            xxh3_64_intdigest(buffer[a:b], subset)
            for a, b in pairwise(byte_offsets.tolist())
        ]
        null_mask[:, subset] = np.diff(byte_offsets) == 0
    signatures = signatures.view(np.int64)
    signatures[:, 0] = np.where(
        null_mask[:, 0], fallback_hashes.to_numpy(), signatures[:, 0]
    )
    null_mask[:, 0] = False
    return arrays.to_lists(
        pa.array(signatures.ravel(), mask=null_mask.ravel()),
        n_subsets * np.arange(len(offsets)),
    )
