"""Shuffle records that are too numerous and too small for one Spark row each, such as one per word of a corpus.

NumPy records are batched into compressed packets, one per sender and destination group. Each sender writes to at most
``fan_out`` groups, which keeps packets large. A larger corpus uses more shuffle stages instead, each of which routes
on one more digit of the destination group id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourgrid.llm import arrays

PACKETS_SCHEMA = "group long, records binary"


@dataclass(frozen=True)
class Router:
    """Routes records to groups whose ids have ``digits`` digits in the given ``base``."""

    base: int
    digits: int

    @property
    def groups(self) -> int:
        return self.base**self.digits

    def neighbours(self, group: int, digit: int) -> np.ndarray:
        """Return the group ids that match ``group`` in every position other than ``digit``, ordered by that digit."""
        stride = self.base**digit
        return group + (np.arange(self.base) - group // stride % self.base) * stride

    def deal(self, records: np.ndarray, digit_values: np.ndarray) -> pa.Array:
        """Partition records by ``digit_values``, returning one packet per possible value."""
        digit_values = digit_values.astype(np.uint16)
        planes = _to_byte_planes(records.take(np.argsort(digit_values, kind="stable")))
        offsets = arrays.counts_to_offsets(
            np.bincount(digit_values, minlength=self.base)
        ).tolist()
        return pa.array(
            [_compress(planes[:, start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )

    def send(self, group: int, records: np.ndarray, digit: int = 0) -> pa.RecordBatch:
        """Build a :data:`PACKETS_SCHEMA` batch that routes records on one digit of their destination field ``to``."""
        packets = self.deal(records, records["to"] // self.base**digit % self.base)
        return pa.record_batch(
            {"group": self.neighbours(group, digit), "records": packets}
        )

    def deliver(self, packets_df: DataFrame, kind: np.dtype) -> DataFrame:
        """Run the remaining shuffle stages so that each packet's ``group`` is the destination of all its records."""

        def make_forwarder(digit: int) -> Callable[[pa.Table], pa.Table]:
            def forward(packets: pa.Table) -> pa.Table:
                return pa.table(
                    self.send(
                        packets["group"][0].as_py(),
                        unpack(packets["records"], kind),
                        digit,
                    )
                )

            return forward

        for digit in range(1, self.digits):
            packets_df = packets_df.groupBy("group").applyInArrow(
                make_forwarder(digit), PACKETS_SCHEMA
            )
        return packets_df


@dataclass(frozen=True)
class ShuffleConfig:
    """Partitioning settings for the shuffle. They do not affect results."""

    group_records: int = 600_000
    fan_out: int = 1024
    slab_bytes: int = arrays.CHUNK_BYTES

    def router(self, num_records: int) -> Router:
        """Create a router with enough groups for ``num_records`` records."""
        num_groups = max(1, math.ceil(num_records / self.group_records))
        num_digits = max(1, math.ceil(math.log(num_groups, self.fan_out)))
        return Router(math.ceil(num_groups ** (1 / num_digits)), num_digits)


def make_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``, the first of which must be an array. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> pa.Array:
    """Serialize records into a column containing a single packet."""
    return pa.array([_compress(_to_byte_planes(records))], pa.binary())


def unpack(packets: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """Deserialize a column of packets into a single array of records."""
    chunks = [np.empty((0, kind.itemsize), np.uint8)]
    for packet in packets.drop_null().to_pylist():
        payload = pa.decompress(packet[8:], int.from_bytes(packet[:8]), "zstd")
        chunks.append(
            np.ascontiguousarray(
                np.frombuffer(payload, np.uint8).reshape(kind.itemsize, -1).T
            )
        )
    return np.concatenate(chunks).ravel().view(kind)


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    """Transpose records into one row per byte position, which compresses far better than a record-major layout."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T


def _compress(planes: np.ndarray) -> bytes | None:
    if not planes.size:
        return None
    return planes.size.to_bytes(8) + pa.compress(
        np.ascontiguousarray(planes), "zstd", asbytes=True
    )
