"""Group matching text fingerprints and collect the duplicate spans they identify.

Equal fingerprints are pre-aggregated before every shuffle, so a passage found in most documents does not cause skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length, zip_with

from hourgrid.llm import arrays
from hourgrid.llm.packets import ShuffleConfig, make_records, unpack

# Each operator defines what the `marked` flag means. Spans with different flag values are never merged.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4"), ("marked", "?")]
)

# Takes records and returns the matched spans, plus one record per distinct fingerprint for the next stage.
Resolver = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_PACKETS_SCHEMA = "group long, records binary, spans binary"
_SPANS_SCHEMA = "doc_id long, marked boolean, starts array<int>, ends array<int>"


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def total_span_length(spans: DataFrame, padding: int) -> int:
    """Sum the lengths of the spans returned by :func:`find_matching_spans`, adding ``padding`` to each."""
    lengths = spans.select(
        explode(zip_with("starts", "ends", lambda start, end: end - start)).alias(
            "length"
        )
    )
    return lengths.agg(F.sum(col("length") + padding)).first()[0] or 0


def records_to_spans(
    records: np.ndarray, length: np.ndarray | int, marked: bool = False
) -> np.ndarray:
    return make_records(
        SPAN_DTYPE,
        doc_id=records["doc_id"],
        start=records["start"],
        length=length,
        marked=marked,
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def read_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return span starts, ends and row offsets from a :func:`find_matching_spans` batch. Null means no spans."""
    starts, offsets = arrays.from_lists(batch["starts"])
    return starts, arrays.from_lists(batch["ends"])[0], offsets


def find_matching_spans(
    docs: DataFrame,
    scan: Callable[[pa.RecordBatch], np.ndarray],
    kind: np.dtype,
    resolve: Resolver,
    expected_records: int,
    config: ShuffleConfig,
) -> DataFrame:
    """Extract records from documents with ``scan``, co-locate them by ``key`` and find matches with ``resolve``.

    Returns the ``starts`` and ``ends`` of the merged spans for each ``doc_id`` and ``marked`` value that has any.
    """
    router = config.router(expected_records)

    def build_packets(
        group: int, stage: int, spans: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records by key until equal keys are co-located. Always partition spans by document."""
        digit = stage % router.digits

        def hash_partition(items: np.ndarray, field: str) -> pa.Array:
            return router.deal(
                items,
                (arrays.rehash(items[field].astype(np.uint64), digit) >> 32)
                * router.base
                >> 32,
            )

        return pa.record_batch(
            {
                "group": router.neighbours(group, digit),
                "records": hash_partition(
                    records if stage < router.digits else records[:0], "key"
                ),
                "spans": hash_partition(_merge_spans(spans), "doc_id"),
            }
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, config.slab_bytes):
            source_group = (
                int(arrays.mix64(chunk["doc_id"][:1].to_numpy().view(np.uint64))[0])
                % router.groups
            )
            yield build_packets(source_group, 0, *resolve(scan(chunk)))

    def make_combiner(stage: int) -> Callable[[pa.Table], pa.Table]:
        def combine(packets: pa.Table) -> pa.Table:
            matched_spans, records = resolve(unpack(packets["records"], kind))
            spans = np.concatenate(
                [matched_spans, unpack(packets["spans"], SPAN_DTYPE)]
            )
            return pa.table(
                build_packets(packets["group"][0].as_py(), stage, spans, records)
            )

        return combine

    # Sort so that a retried task produces the same chunks, keeping its packets consistent with those already fetched.
    packets = docs.sortWithinPartitions("doc_id").mapInArrow(
        scan_partition, _PACKETS_SCHEMA
    )
    for stage in range(1, 2 * router.digits):
        packets = packets.groupBy("group").applyInArrow(
            make_combiner(stage), _PACKETS_SCHEMA
        )
    return packets.groupBy("group").applyInArrow(_spans_by_document, _SPANS_SCHEMA)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per ``doc_id`` and ``marked`` value, and return them sorted."""
    doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
    starts = (2 * doc_indices + spans["marked"] << 32) + spans["start"]
    starts, ends = merge_ranges(starts, starts + spans["length"])
    return make_records(
        SPAN_DTYPE,
        doc_id=doc_ids[starts >> 33],
        marked=starts >> 32 & 1,
        start=starts & 0xFFFFFFFF,
        length=ends - starts,
    )


def _spans_by_document(packets: pa.Table) -> pa.Table:
    spans = _merge_spans(unpack(packets["spans"], SPAN_DTYPE))
    offsets = np.append(
        np.flatnonzero(arrays.changes(spans["doc_id"], spans["marked"])), len(spans)
    )
    return pa.table(
        {
            "doc_id": spans["doc_id"][offsets[:-1]],
            "marked": spans["marked"][offsets[:-1]],
            "starts": arrays.to_lists(spans["start"].copy(), offsets),
            "ends": arrays.to_lists(spans["start"] + spans["length"], offsets),
        }
    )
