"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Each sketching pass hashes every shingle to a random bin, and each bin keeps its minimum value. Later passes produce
larger values, so a sketch is final once all its bins are filled, usually after a few passes. After as many passes as
there are bins, each further pass targets one bin in turn, which guarantees that all are filled. Two sketches match in
a bin with probability equal to the sets' Jaccard similarity, with the same concentration as independent MinHashes.

Documents that match on a whole band of bins share an LSH bucket. A bucket's pairs are never materialized:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's representative (lowest id), which connects most groups.
3. Where a bucket still spans several components, a member remains a candidate only if enough of its shingles occur in
   any other component. This prunes documents that only share boilerplate.
4. The remaining candidates are compared exhaustively, in tiles of bounded size that return only a spanning forest.

Every edge is verified against the full shingle sets, and the result matches an all-pairs comparison in every bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    size,
    struct,
    xxhash64,
)

from hourgrid.functions.numeric import has_multiple_values
from hourgrid.llm import arrays
from hourgrid.llm.tables import hash_join_on_doc_id, document_bytes, join_with_aggregate
from hourgrid.models.components import connected_components
from hourgrid.storage.scratch import Workspace, materialize

_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
)
_EMPTY_BIN = np.iinfo(np.uint64).max
_TILE_COLUMNS = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    With the default bands, a pair at exactly 80% similarity shares no bucket with a probability of three in a million.
    At 85%, this false negative rate is a few hundred times lower.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def holds(self, intersection_size, left_size, right_size):
        """Return whether sets of these sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), tile: int = 256
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` (true for that id).

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle uses its whole word
    sequence as its only shingle. Null or blank text has no shingles and matches nothing. Text is never truncated. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Other
    columns are ignored. Empty input produces empty output.
    """
    docs = document_bytes(docs)
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        sketches = workspace.store(
            docs.mapInArrow(
                partial(_sketch_batches, similarity=similarity), _SKETCHES_SCHEMA
            )
        )
        fingerprint_keys = ["n_shingles", "digest_a", "digest_b"]
        canonical_docs = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy(fingerprint_keys)
            .agg(F.min("doc_id").alias("node"))
        )

        members = sketches.join(
            canonical_docs.selectExpr("node AS doc_id"), "doc_id", "semi"
        )
        members = members.select("doc_id", explode("buckets").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("first"), count("*").alias("size")
        )
        members = workspace.store(
            join_with_aggregate(
                members, buckets.filter("size > 1").drop("size"), ["bucket"]
            )
        )
        compute_shingles = partial(_set_batches, shingle_words=similarity.shingle_words)
        candidates = hash_join_on_doc_id(
            docs, members.select("doc_id").distinct(), "semi"
        )
        doc_shingles = workspace.store(
            candidates.mapInArrow(compute_shingles, "doc_id long, shingles array<long>")
        )

        components = connected_components(
            _link_to_bucket_representative(members, doc_shingles, similarity)
        )
        unresolved = workspace.store(
            _find_multi_component_buckets(
                _with_component(members.drop("first"), components, "doc_id")
            )
        )
        unresolved = workspace.store(
            _find_multi_component_buckets(
                unresolved.join(
                    _find_candidates(unresolved, doc_shingles, similarity), "doc_id"
                )
            )
        )
        if not unresolved.isEmpty():
            components = connected_components(
                components.union(
                    _links_in_tiles(unresolved, doc_shingles, similarity, tile)
                )
            )

        groups = _with_component(
            sketches.join(canonical_docs, fingerprint_keys, "left"), components, "node"
        )
        groups = groups.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        return materialize(
            groups.withColumn("kept", expr("doc_id = component_id")), "near-duplicates"
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
    data, offsets = arrays.from_binary(texts)
    starts, ends, offsets = arrays.find_words(data, offsets)
    # Zero-pad between texts so that a text with too few words still yields one shingle.
    padding = shingle_words - 1
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + padding * np.arange(len(word_counts))
    padded_hashes = np.zeros(len(starts) + padding * len(word_counts), np.uint64)
    padded_hashes[arrays.concat_ranges(padded_starts, word_counts)] = (
        arrays.hash_ranges(arrays.lower_ascii(data), starts, ends)
    )
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - padding, 1))
    shingles = arrays.hash_ngrams(padded_hashes, shingle_words)[
        arrays.concat_ranges(padded_starts, shingle_counts)
    ]
    return arrays.distinct_per_row(shingles, arrays.counts_to_offsets(shingle_counts))


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return one sketch of ``num_bins`` values per set. A value's high bits encode the pass that produced it."""
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    sizes = np.diff(offsets)
    unfilled = np.flatnonzero(sizes)
    for step in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = arrays.rehash(
            elements[arrays.concat_ranges(offsets[unfilled], sizes[unfilled])], step
        )
        bin_indices = (
            ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            if step < num_bins
            else step - num_bins
        )
        values = hashes >> 16 | step << 48
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * num_bins, sizes[unfilled]) + bin_indices,
            values,
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        sketches = sketch_sets(
            shingles, offsets, similarity.bands * similarity.band_bins
        )
        buckets = arrays.mix64(sketches).reshape(-1, similarity.band_bins).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest_a": arrays.row_sums(shingles, offsets).view(np.int64),
                "digest_b": arrays.row_sums(arrays.mix64(shingles), offsets).view(
                    np.int64
                ),
                "buckets": arrays.to_lists(
                    buckets.view(np.int64), similarity.bands * np.arange(len(offsets))
                ),
            }
        )


def _set_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shingles": arrays.to_lists(shingles.view(np.int64), offsets),
            }
        )


def _with_component(df: DataFrame, components: DataFrame, join_key: str) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", join_key), join_key, "left")
    return joined.withColumn("component", coalesce("component", join_key))


def _link_to_bucket_representative(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("doc_id != first").select("doc_id", "first").distinct()
    pairs = hash_join_on_doc_id(doc_shingles, pairs).join(
        doc_shingles.toDF("first", "others"), "first"
    )
    intersection = array_intersect("shingles", "others")
    sizes = (
        size(shingles).cast("long") for shingles in (intersection, "shingles", "others")
    )
    return pairs.filter(similarity.holds(*sizes)).select("doc_id", "first")


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, deduplicating buckets with identical members."""
    spans_components = has_multiple_values("component").alias("mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(spans_components, bit_xor(xxhash64("doc_id")).alias("membership"))
        .filter("mixed")
    )
    return (
        join_with_aggregate(members, buckets, ["bucket"])
        .selectExpr("membership AS bucket", "doc_id", "component")
        .distinct()
    )


def _find_candidates(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``doc_id`` of members whose shingle overlap with all other components combined meets the threshold."""
    member_shingles = hash_join_on_doc_id(
        doc_shingles, members.select("doc_id", "component").distinct()
    )
    shingles = member_shingles.withColumn("size", size("shingles").cast("long"))
    shingles = shingles.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        has_multiple_values("component").alias("shared")
    )
    shared_counts = (
        join_with_aggregate(
            shingles, shingle_flags.filter("shared"), ["shingle"], "semi"
        )
        .groupBy("doc_id", "size")
        .count()
    )
    return shared_counts.filter(
        100 * col("count") >= similarity.percent * col("size")
    ).select("doc_id")


def _links_in_tiles(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig, tile: int
) -> DataFrame:
    """Find edges by comparing the members outside each bucket's largest component with all members of that bucket."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile).alias("rows"),
        ceil(F.sum("count") / tile).alias("columns"),
    )
    build_tiles_sql = "transform(sequence(0, rows - 1), i -> (i AS row, pmod(lot, columns) AS column, false AS probes))"
    probe_tiles_sql = "transform(sequence(0, columns - 1), i -> (pmod(lot, rows) AS row, i AS column, true AS probes))"
    tile_assignments = expr(
        f"concat({build_tiles_sql}, IF(component = largest, array(), {probe_tiles_sql}))"
    )
    tiles = join_with_aggregate(members, buckets, ["bucket"]).withColumn(
        "lot", xxhash64("doc_id")
    )
    tiles = tiles.select("bucket", "doc_id", "component", inline(tile_assignments))

    def compare(tile_members: pa.Table) -> pa.Table:
        return _compare_tile(tile_members, similarity)

    return (
        hash_join_on_doc_id(doc_shingles, tiles)
        .groupBy("bucket", "row", "column")
        .applyInArrow(compare, "a long, b long")
    )


def _compare_tile(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by the tile's matching pairs."""
    is_probe = members["probes"].to_numpy()
    sides = [
        arrays.from_lists(members["shingles"].filter(mask))
        for mask in (is_probe, ~is_probe)
    ]
    sizes = [np.diff(offsets) for _, offsets in sides]
    shared_shingles = np.intersect1d(sides[0][0], sides[1][0])
    intersection_sizes = np.zeros((len(sizes[0]), len(sizes[1])), np.int64)
    for start in range(0, len(shared_shingles), _TILE_COLUMNS):
        left, right = (
            _incidence_matrix(*side, shared_shingles[start : start + _TILE_COLUMNS])
            for side in sides
        )
        intersection_sizes += (left @ right.T).astype(np.int64)

    rows, columns = np.nonzero(
        similarity.holds(intersection_sizes, sizes[0][:, None], sizes[1])
    )
    component_ids, labels = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    roots = component_ids[
        arrays.union_components(
            np.arange(len(component_ids)),
            labels[is_probe][rows],
            labels[~is_probe][columns],
        )
    ]
    return pa.table(
        {"a": component_ids[component_ids != roots], "b": roots[component_ids != roots]}
    )


def _incidence_matrix(
    elements: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a binary matrix whose entry ``(i, j)`` is 1 if set ``i`` contains ``columns[j]``."""
    column_indices = np.searchsorted(columns, elements)
    found = columns.take(column_indices, mode="clip") == elements
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[arrays.parent_indices(offsets)[found], column_indices[found]] = 1
    return matrix
