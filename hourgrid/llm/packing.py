"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` rows regardless of corpus size. The plan is a list of *patterns*, each with the number of sequences that
use it. Spark distributes each pattern's sequences evenly over the input order, and joins the n-th piece of a length to
the n-th slot of that length. Each sequence therefore holds pieces from roughly the same part of the input.

Planning has two steps. First, the longest piece starts a sequence, and a subset-sum index over up to three available
pieces determines whether the remaining space can be filled exactly. Leftover pieces are packed by best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hourgrid.llm.tables import number_rows, total_before, with_row_order
from hourgrid.llm.tokens import Vocabulary, tokenize_documents
from hourgrid.storage.scratch import Workspace, materialize

_LARGEST_COMBINATION = 3
_RETAINED_FRACTIONS = (1, 0.95, 0.8, 0.5, 0)


@dataclass(frozen=True)
class PackingPattern:
    """A layout with ``pieces[length]`` pieces of each length, and the number of ``sequences`` that use it."""

    pieces: Counter[int]
    sequences: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents and assign each piece a ``sequence_id`` and ``offset``.

    See :func:`~hourgrid.llm.tokens.tokenize_documents` for the other columns and the edge cases. Sequences follow the
    stored order of the documents, so packing preserves a curriculum.
    """
    docs = with_row_order(docs.select("doc_id", "text"), "origin")
    pieces = tokenize_documents(docs, vocabulary, capacity, carried=["origin"])
    return pack_pieces(pieces, capacity, order=["origin", "piece"]).drop("origin")


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Sequences are numbered by the mean position of their tokens in ``order``. Ordering is best effort and never adds a
    sequence: it is preserved best when each length has many evenly distributed pieces. The result is deterministic.

    A ``length`` outside 1 to ``capacity`` raises ``ValueError``. Duplicate rows each get their own slot, and nulls
    sort first. Other columns are passed through. Empty input produces empty output.
    """
    payload_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    keys = (
        monotonically_increasing_id().alias("serial"),
        struct(*order).alias("key"),
        "length",
    )
    materialized = materialize(
        pieces.select(*keys, struct(*payload_columns).alias("row")),
        "pieces",
        compression="zstd",
    )
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    slot_table = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    assignments = _assign_slots(
        materialized.drop("row"),
        slot_table,
        blocks=math.isqrt(sum(histogram.values())) + 1,
    )
    # The token ids were excluded from the sorts above; a shuffle hash join avoids sorting them here too.
    return materialized.join(assignments.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold exactly ``histogram[length]`` pieces of each length.

    The last exact-fit patterns can consume short pieces that would have fit in the unused space beside leftover long
    ones. They are rolled back where that saves sequences, so the plan is never worse than best-fit decreasing alone.
    """
    exact_patterns = _exact_patterns(histogram, capacity)

    def complete_plan(patterns: list[PackingPattern]) -> list[PackingPattern]:
        remaining = Counter(histogram)
        for pattern in patterns:
            remaining.subtract(
                {
                    length: repeats * pattern.sequences
                    for length, repeats in pattern.pieces.items()
                }
            )
        return [*patterns, *_best_fit_decreasing(remaining, capacity)]

    plans = (
        complete_plan(exact_patterns[: round(fraction * len(exact_patterns))])
        for fraction in _RETAINED_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _exact_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    while longest := inventory.longest(capacity):
        if pieces := inventory.exact_fill(longest):
            patterns.append(
                PackingPattern(
                    pieces,
                    min(
                        int(inventory.counts[length]) // repeats
                        for length, repeats in pieces.items()
                    ),
                )
            )
            for length, repeats in pieces.items():
                inventory.add(length, -repeats * patterns[-1].sequences)
        else:
            inventory.add(longest, -inventory.counts[longest])
    return patterns


class _PieceInventory:
    """Available piece counts by length, with a subset-sum index over combinations of up to three pieces."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_LARGEST_COMBINATION + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add or remove pieces. At most three per length are indexed, since no combination needs more."""
        indexed_count = min(self.counts[length], _LARGEST_COMBINATION)
        self.counts[length] += count
        delta = min(self.counts[length], _LARGEST_COMBINATION) - indexed_count
        for _ in range(delta):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(-delta):
            for size in range(_LARGEST_COMBINATION):
                self._ways[size + 1, length:] -= self._ways[size, :-length]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def exact_fill(self, first_length: int) -> Counter[int] | None:
        """Find pieces that fill a sequence exactly, including one of ``first_length``. Leaves the inventory unchanged.

        Greedily adds the longest piece that fits until the index has a complement for the remaining gap.
        """
        reserved = Counter()
        gap = self._capacity
        length = first_length
        complement = None
        while length and complement is None:
            count = max(
                1, min(int(self.counts[length]), gap // length - _LARGEST_COMBINATION)
            )
            reserved[length] += count
            self.add(length, -count)
            gap -= count * length
            complement = self._complement(gap)
            length = self.longest(gap)
        for length, count in reserved.items():
            self.add(length, count)
        return None if complement is None else reserved + Counter(complement)

    def _complement(self, gap: int) -> list[int] | None:
        """Find the fewest pieces whose lengths sum to ``gap``."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(gap, sizes[0]) if len(sizes) else None

    def _combination(self, total: int, size: int) -> list[int] | None:
        """Find ``size`` pieces that sum to ``total``, preferring similar lengths to save short ones for small gaps."""
        if not self._ways[size, total]:
            return None
        if size <= 1:
            return [total] * size
        candidates = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[size - 1, total::-1] > 0)
        )
        for length in candidates[
            np.argsort(abs(candidates * size - total), kind="stable")
        ].tolist():
            self.add(length, -1)
            other_lengths = self._combination(total - length, size - 1)
            self.add(length, 1)
            if other_lengths is not None:
                return [length, *other_lengths]
        return None


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    open_patterns: list[tuple[int, PackingPattern]] = []

    def get_gap(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(open_patterns, length, key=get_gap)
            empty_entry = capacity, PackingPattern(Counter(), remaining)
            gap, pattern = (
                open_patterns.pop(best_index)
                if best_index < len(open_patterns)
                else empty_entry
            )
            repeats = min(gap // length, remaining)
            filled = PackingPattern(
                pattern.pieces + Counter({length: repeats}),
                min(pattern.sequences, remaining // repeats),
            )
            insort(open_patterns, (gap - repeats * length, filled), key=get_gap)
            if pattern.pieces and filled.sequences < pattern.sequences:
                insort(
                    open_patterns,
                    (
                        gap,
                        PackingPattern(
                            pattern.pieces, pattern.sequences - filled.sequences
                        ),
                    ),
                    key=get_gap,
                )
            remaining -= repeats * filled.sequences
    return (pattern for _, pattern in open_patterns)


def _assign_slots(pieces: DataFrame, slot_table: DataFrame, blocks: int) -> DataFrame:
    """Return each piece's ``serial``, ``sequence_id`` and ``offset``. Ranking is split into ``blocks`` blocks."""
    rank_within_length = partial(
        total_before, name="number", value=lit(1), within=["length"]
    )
    with Workspace(pieces.sparkSession, "packing") as workspace:
        pieces = number_rows(
            pieces, "position", ["key", "serial"], workspace.store
        ).drop("key")
        pieces = workspace.store(
            rank_within_length(
                pieces, block=expr(f"position div {blocks}"), order=["position"]
            )
        )

        # Each length has as many slots as pieces, so the piece ranks can also be used to enumerate the slots.
        slots = pieces.join(
            broadcast(slot_table), "length"
        )  # Safe to broadcast: plan size depends only on capacity
        slots = slots.filter(
            "number >= first_number AND number < end_number"
        ).selectExpr(
            "length",
            "first_sequence + (number - first_number) div repeats AS planned",
            "first_offset + (number - first_number) % repeats * length AS offset",
            "(number - first_number + 0.5D) / (end_number - first_number) AS due",
        )
        slots = rank_within_length(
            slots, block=floor(col("due") * blocks), order=["due", "planned", "offset"]
        )

        mean_position = expr("sum(position * length) / sum(length) AS middle")
        members = collect_list(struct("serial", "offset")).alias("members")
        sequences = (
            pieces.join(slots, ["length", "number"])
            .groupBy("planned")
            .agg(mean_position, members)
        )
        numbered = number_rows(
            sequences,
            "sequence_id",
            ["middle", "planned"],
            partial(materialize, label="sequences"),
        )
    return numbered.select("sequence_id", inline("members"))


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece ranks and its first slot's sequence and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.pieces.items():
            end_rank = next_rank[length] + repeats * pattern.sequences
            rows.append(
                (length, next_rank[length], end_rank, repeats, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + repeats * length
        first_sequence += pattern.sequences
    column_names = [
        "length",
        "first_number",
        "end_number",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
