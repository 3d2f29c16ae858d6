"""Distributed suffix sorting with the difference cover modulo 3 (Kärkkäinen and Sanders 2003; Kulla and Sanders 2007).

1. Sort the symbol triples at positions 1 and 2 modulo 3 (the *sample*) and assign them lexicographic *names*.
2. The names form a string two thirds as long. Sort its suffixes recursively to rank the sample suffixes.
3. Merge the remaining suffixes with the sample suffixes. For any two positions, a common offset of at most two puts
   both in the sample, so a comparison needs at most two symbols and one rank.

The text is stored as a table with one row per *block*. Every sort is a distributed sample sort: blocks send records to
buckets bounded by splitters, and buckets return names or ranks. One shuffle splits a key range into at most
``router.base`` partitions. Larger inputs take more shuffles, with separate splitters for each range, so no sample or
set of splitters grows with the input. Triples are deduplicated per block and equal suffixes are spread over adjacent
buckets, so repetitive text does not cause skew.

Only the requested suffixes (the ``wanted`` column) are sorted, and only by their first ``depth`` symbols, which must
lie within their block. The recursion therefore ends after about ``log3(depth)`` levels, regardless of repeat length.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from hourgrid.llm import arrays
from hourgrid.llm.packets import PACKETS_SCHEMA, Router, pack, make_records, unpack
from hourgrid.storage.scratch import Workspace

BLOCKS_SCHEMA = "group long, symbols binary, wanted binary, tags binary"

_INT64_DTYPE = np.dtype("<i8")
_TRIPLE_DTYPE = np.dtype(
    [("symbols", _INT64_DTYPE, 3), ("block", "<u4"), ("to", "<u4")]
)
_NAME_DTYPE = np.dtype([("name", _INT64_DTYPE), ("to", "<u4")])
_POSITION_DTYPE = np.dtype([("position", "<i4"), ("block", "<u4")])
_RANK_DTYPE = np.dtype([("rank", _INT64_DTYPE), ("position", "<i4"), ("to", "<u4")])

_SAMPLES_PER_BUCKET = 32
_SAMPLES_PER_RANGE = 256  # skew in a range propagates to all its buckets
_PADDING = 5  # number of symbols the last sample triples read past the end


def make_block_row(
    block_id: int,
    symbols: np.ndarray,
    positions: np.ndarray,
    tags: np.ndarray,
    depth: int,
) -> pa.RecordBatch:
    """Build a :data:`BLOCKS_SCHEMA` row from symbols, ascending positions of the suffixes to sort, and their tags.

    The recursion rounds ``depth`` up to a power of three, and starts reading up to that far ahead. The symbols are
    zero-padded so that it never reads past the end of the block, which could make comparisons non-transitive.
    """
    return _serialise_block(
        block_id, np.pad(symbols, (0, 6 * max(depth, 3))), positions, tags
    )


def _serialise_block(
    block_id: int, symbols: np.ndarray, positions: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    packed_columns = {
        "symbols": pack(symbols.astype(_INT64_DTYPE)),
        "wanted": pack(positions.astype(_INT64_DTYPE)),
    }
    return pa.record_batch({"group": [block_id], **packed_columns, "tags": pack(tags)})


@dataclass(frozen=True)
class SuffixSorter:
    """Sort suffixes into one bucket per ``router`` group. Block IDs must match the router's group IDs."""

    router: Router
    work: Workspace

    def visit_in_order(
        self,
        blocks: DataFrame,
        depth: int,
        tag_dtype: np.dtype,
        visit: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
        symbol_bits: int = 8,
    ) -> DataFrame:
        """Call ``visit`` with each bucket's ID and its tags in suffix array order, and return the resulting rows."""
        names = self.work.store(self._name_sample(blocks, symbol_bits))
        ranks = self._rank(names, math.ceil(depth / 3), 3 * symbol_bits)
        fields = [
            ("residue", "u1"),
            ("symbols", _INT64_DTYPE, 2),
            ("ranks", _INT64_DTYPE, 3),
            ("tag", tag_dtype),
            ("to", "<u4"),
        ]
        suffix_dtype = np.dtype(fields)

        def build_suffixes(block: pa.Table, rank_packets: pa.Table) -> pa.Table:
            suffixes = _build_suffix_records(
                block, unpack(rank_packets["records"], _RANK_DTYPE), suffix_dtype
            )
            return pa.table({"group": block["group"], "records": pack(suffixes)})

        def merge_bucket(packets: pa.Table) -> pa.Table:
            return pa.table(
                visit(
                    _get_group_id(packets),
                    _sort_tags_by_suffix(unpack(packets["records"], suffix_dtype)),
                )
            )

        suffixes = self.work.store(
            _cogroup(blocks, ranks, build_suffixes, PACKETS_SCHEMA), replacing=names
        )
        bucketed = self._to_buckets(
            suffixes,
            partial(_unpack_records, kind=suffix_dtype),
            _assign_suffix_buckets,
            suffix_dtype,
        )
        return bucketed.groupBy("group").applyInArrow(merge_bucket, schema)

    def _rank(self, blocks: DataFrame, depth: int, symbol_bits: int) -> DataFrame:
        """Rank the requested suffixes and return the ranks as packets addressed to their blocks."""
        router = self.router

        def rank_by_triple(block: pa.Table, names: np.ndarray) -> pa.RecordBatch:
            ranks = make_records(
                _RANK_DTYPE, rank=names, position=_requested_positions(block)
            )
            return pa.record_batch(
                {"group": [_get_group_id(block)], "records": pack(ranks)}
            )

        def rank_by_order(bucket: int, positions: np.ndarray) -> pa.RecordBatch:
            ranks = (bucket << 32) + np.arange(len(positions))
            return router.send(
                bucket,
                make_records(
                    _RANK_DTYPE,
                    rank=ranks,
                    position=positions["position"],
                    to=positions["block"],
                ),
            )

        if depth <= 3:
            return self._name_triples(
                blocks, _requested_triples, rank_by_triple, PACKETS_SCHEMA
            )
        return router.deliver(
            self.visit_in_order(
                blocks,
                depth,
                _POSITION_DTYPE,
                rank_by_order,
                PACKETS_SCHEMA,
                symbol_bits,
            ),
            _RANK_DTYPE,
        )

    def _name_sample(self, blocks: DataFrame, symbol_bits: int) -> DataFrame:
        """Build the blocks for the next recursion level.

        If a triple fits in one integer, its packed value already preserves order and is used as its name.
        """

        def name_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                first, second, third = _sample_triples(block)
                yield _build_next_level(
                    block, (first << symbol_bits | second) << symbol_bits | third
                )

        if 3 * symbol_bits < 64:
            return blocks.mapInArrow(name_locally, BLOCKS_SCHEMA)
        return self._name_triples(
            blocks, _sample_triples, _build_next_level, BLOCKS_SCHEMA
        )

    def _name_triples(
        self,
        blocks: DataFrame,
        get_triples: Callable,
        build_output: Callable,
        schema: str,
    ) -> DataFrame:
        """Assign order-preserving names to triples, then apply ``build_output`` to each block and its names."""
        router, blocks = self.router, blocks.drop("tags")

        def build_triple_records(block: pa.RecordBatch) -> np.ndarray:
            return make_records(
                _TRIPLE_DTYPE, symbols=get_triples(block).T, block=_get_group_id(block)
            )

        def assign_names(packets: pa.Table) -> pa.Table:
            bucket = _get_group_id(packets)
            triples = unpack(packets["records"], _TRIPLE_DTYPE)
            names = (bucket << 32) + _dense_rank(_sort_key(triples["symbols"].T))
            return pa.table(
                router.send(
                    bucket, make_records(_NAME_DTYPE, name=names, to=triples["block"])
                )
            )

        def apply_names(block: pa.Table, name_packets: pa.Table) -> pa.Table:
            # Names preserve order, so the n-th smallest name belongs to the n-th smallest triple.
            names = np.sort(unpack(name_packets["records"], _NAME_DTYPE)["name"])
            return pa.table(
                build_output(block, names[_dense_rank(_sort_key(get_triples(block)))])
            )

        bucketed = self._to_buckets(
            blocks, build_triple_records, _assign_triple_buckets, _TRIPLE_DTYPE
        )
        name_packets = router.deliver(
            bucketed.groupBy("group").applyInArrow(assign_names, PACKETS_SCHEMA),
            _NAME_DTYPE,
        )
        return _cogroup(blocks, name_packets, apply_names, schema)

    def _to_buckets(
        self,
        df: DataFrame,
        get_records: Callable,
        partitioner: Callable,
        kind: np.dtype,
    ) -> DataFrame:
        """Range-partition each row's records into buckets, resolving bucket IDs from the most significant digit down.

        ``partitioner`` assigns each record a partition given the splitters. A stored ``df`` may be deleted.
        """
        router = self.router
        top_digit = self.router.digits - 1

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield _route_records(
                    router,
                    _get_group_id(row),
                    partitioner(get_records(row), splitters),
                    top_digit,
                )

        splitters = np.empty(0, kind)
        if router.groups > 1:
            sample = _sample_records(
                df, get_records, top_digit, rows_per_part=router.base**top_digit
            )
            splitters = _choose_splitters(sample.toArrow(), kind, router.base)
        routed = df.mapInArrow(route_batches, PACKETS_SCHEMA)
        for digit in reversed(range(top_digit)):
            df = self.work.store(routed.dropna(), replacing=df)
            routed = self._cut_ranges(df, partitioner, kind, digit)
        return routed

    def _cut_ranges(
        self, packets: DataFrame, partitioner: Callable, kind: np.dtype, digit: int
    ) -> DataFrame:
        """Split each range on one more bucket ID digit. A range is the set of groups that share all higher digits."""
        router = self.router
        range_width = self.router.base ** (digit + 1)

        def choose_range_splitters(sample: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "group": [_get_group_id(sample)],
                    "records": pack(_choose_splitters(sample, kind, router.base)),
                }
            )

        def route_group(
            group_key: tuple, group_packets: pa.Table, splitters: pa.Table
        ) -> pa.Table:
            # Ties are assigned round-robin, so a retried task must see its packets in the same order.
            records = partitioner(
                _unpack_records(group_packets.sort_by("records"), kind),
                _unpack_records(splitters, kind),
            )
            return pa.table(
                _route_records(router, group_key[0].as_py(), records, digit)
            )

        sample = _sample_records(
            packets,
            partial(_unpack_records, kind=kind),
            digit,
            rows_per_part=range_width,
        )
        samples_by_range = sample.withColumn(
            "group", expr(f"group - group % {range_width}")
        ).groupBy("group")
        range_splitters = self.work.store(
            samples_by_range.applyInArrow(choose_range_splitters, PACKETS_SCHEMA)
        )
        groups_in_range = explode(sequence("group", col("group") + range_width - 1))
        return _cogroup(
            packets,
            range_splitters.withColumn("group", groups_in_range),
            route_group,
            PACKETS_SCHEMA,
        )


def _sample_records(
    df: DataFrame, get_records: Callable, digit: int, rows_per_part: int
) -> DataFrame:
    """Sample rows, then draw the same number of records from each. ``among`` holds the row's total record count."""
    samples_per_row = (
        _SAMPLES_PER_RANGE if digit else _SAMPLES_PER_BUCKET
    ) / rows_per_part

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            if len(records := get_records(row)):
                indices = np.random.default_rng(_get_group_id(row)).integers(
                    len(records), size=math.ceil(samples_per_row)
                )
                yield pa.record_batch(
                    {
                        "group": row["group"],
                        "among": [len(records)],
                        "records": pack(records[indices]),
                    }
                )

    return df.sample(samples_per_row / math.ceil(samples_per_row), seed=0).mapInArrow(
        sample_batches, "group long, among long, records binary"
    )


def _route_records(
    router: Router, group_id: int, records: np.ndarray, digit: int
) -> pa.RecordBatch:
    """Build packets that route each record to the group whose ID has the record's ``to`` value at ``digit``."""
    return pa.record_batch(
        {
            "group": router.neighbours(group_id, digit),
            "records": router.deal(records, records["to"]),
        }
    )


def _cogroup(
    blocks: DataFrame, packets: DataFrame, combine: Callable, schema: str
) -> DataFrame:
    """Call ``combine`` with each block and its packets."""
    return (
        blocks.groupBy("group")
        .cogroup(packets.dropna().groupBy("group"))
        .applyInArrow(combine, schema)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _get_group_id(rows: pa.Table | pa.RecordBatch) -> int:
    return rows["group"][0].as_py()


def _unpack_records(packets: pa.Table | pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    return unpack(packets["records"], kind)


def _requested_positions(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack(block["wanted"], _INT64_DTYPE)


def _padded_symbols(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's padded symbols, and its sample positions in next-level order: 1, 4, 7, ..., 2, 5, 8, ..."""
    symbols = unpack(block["symbols"], _INT64_DTYPE)
    mod0_positions = 3 * np.arange(len(symbols) // 3 + 1)
    return np.pad(symbols, (0, _PADDING)), np.concatenate(
        [mod0_positions + 1, mod0_positions + 2]
    )


def _sample_triples(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    symbols, sample_positions = _padded_symbols(block)
    return np.stack([symbols[offset:][sample_positions] for offset in range(3)])


def _requested_triples(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _padded_symbols(block)[0][
        _requested_positions(block) + np.arange(3)[:, None]
    ]


def _build_next_level(
    block: pa.Table | pa.RecordBatch, names: np.ndarray
) -> pa.RecordBatch:
    """Build a block from ``names``, requesting the sample suffixes at most two positions after a requested suffix."""
    symbols, sample_positions = _padded_symbols(block)
    is_required = np.zeros(len(symbols), bool)
    is_required[_requested_positions(block)[:, None] + np.arange(3)] = True
    positions = np.flatnonzero(is_required[sample_positions])
    return _serialise_block(
        _get_group_id(block),
        names,
        positions,
        make_records(_POSITION_DTYPE, position=positions, block=_get_group_id(block)),
    )


def _build_suffix_records(
    block: pa.Table, sample_ranks: np.ndarray, kind: np.dtype
) -> np.ndarray:
    """Build a comparison record for each requested suffix: its first two symbols and the ranks at offsets 0 to 2."""
    symbols, sample_positions = _padded_symbols(block)
    ranks = np.zeros_like(symbols)
    ranks[sample_positions[sample_ranks["position"]]] = sample_ranks["rank"]
    positions = _requested_positions(block)[:, None] + np.arange(3)
    tags = unpack(block["tags"], kind["tag"])
    return make_records(
        kind,
        residue=positions[:, 0] % 3,
        symbols=symbols[positions[:, :2]],
        ranks=ranks[positions],
        tag=tags,
    )


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _sort_key(columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per record, preserving lexicographic order."""

    def bit_width(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    key = columns[0]
    for column in columns[1:]:
        key = _dense_rank(key) if bit_width(key) + bit_width(column) > 63 else key
        column = (
            _dense_rank(column) if bit_width(key) + bit_width(column) > 63 else column
        )
        key = key << bit_width(column) | column
    return key


def _split_by_residue(suffixes: np.ndarray) -> list[np.ndarray]:
    return [suffixes.compress(suffixes["residue"] == residue) for residue in range(3)]


def _comparison_keys(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return comparable sort keys for suffixes from two residue classes.

    A key holds the symbols before the first offset that puts both classes in the sample, then the rank at that offset.
    """
    residues = [*left["residue"][:1], *right["residue"][:1]]
    offset = next(
        offset
        for offset in range(3)
        if all((residue + offset) % 3 for residue in residues)
    )
    columns = [
        np.vstack([side["symbols"].T[:offset], side["ranks"][:, offset]])
        for side in (left, right)
    ]
    keys = _sort_key(np.hstack(columns))
    return keys[: len(left)], keys[len(left) :]


def _choose_splitters(sample: pa.Table, kind: np.dtype, n_buckets: int) -> np.ndarray:
    """Choose splitters at weighted quantiles of the sampled triples, or of suffixes with the most common residue."""
    if not len(records := _unpack_records(sample, kind)):
        return records
    weights = np.repeat(sample["among"].to_numpy(), len(records) // len(sample))
    if kind == _TRIPLE_DTYPE:
        keys = _sort_key(records["symbols"].T)
    else:
        residue_mask = (
            records["residue"] == np.bincount(records["residue"], weights).argmax()
        )
        records = records[residue_mask]
        weights = weights[residue_mask]
        keys, _ = _comparison_keys(records, records[:0])
    order = np.argsort(keys)
    quantile_indices = np.searchsorted(
        np.cumsum(weights[order]), np.arange(1, n_buckets) / n_buckets * weights.sum()
    )
    return records.take(order[quantile_indices])


def _assign_triple_buckets(triples: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Deduplicate triples within each block and assign them to buckets."""
    keys = _sort_key(np.hstack([splitters["symbols"].T, triples["symbols"].T]))
    bounds = keys[: len(splitters)]
    keys = keys[len(splitters) :]
    order = np.argsort(keys)
    order = order[arrays.changes(keys[order], triples["block"][order])]
    distinct = triples.take(order)
    distinct["to"] = np.searchsorted(bounds, keys[order])
    return distinct


def _assign_suffix_buckets(suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Assign suffixes to buckets. Suffixes equal to a splitter are spread round-robin over the eligible buckets."""
    parts = _split_by_residue(suffixes)
    for part in parts:
        keys, bounds = _comparison_keys(part, splitters)
        first_bucket, last_bucket = (
            np.searchsorted(np.sort(bounds), keys, side) for side in ("left", "right")
        )
        part["to"] = first_bucket + np.arange(len(part)) % (
            last_bucket - first_bucket + 1
        )
    return np.concatenate(parts)


def _sort_tags_by_suffix(suffixes: np.ndarray) -> np.ndarray:
    """Return the tags in suffix order, ranking each suffix by counting the smaller ones in every residue class."""
    parts = _split_by_residue(suffixes)
    ranks = [np.zeros(len(part), np.int64) for part in parts]
    for (part, part_ranks), other in product(zip(parts, ranks), parts):
        keys, other_keys = _comparison_keys(part, other)
        part_ranks += np.searchsorted(np.sort(other_keys), keys)
    return np.concatenate([part["tag"] for part in parts]).take(
        np.argsort(np.concatenate(ranks))
    )
