"""Route the records (columns) of integer tables to any number of addresses while keeping packets large.

With one packet per sender and address, the packet count would grow quadratically with the corpus until each held a
single token. Instead, a sender emits at most ``fan_out`` packets. If there are more addresses, each packet targets an
address range, and a relay stage coalesces the packets from many senders before splitting them into narrower ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.arrays import run_offsets
from closebook.llm.ngram.packing import pack, zigzag_decode, unpack, zigzag_encode
from closebook.llm.tasks import Columns, map_arrow_batches, iter_rows

FAN_OUT = 512
COALESCE_SIZE = 1 << 20

# A table's first row is delta-encoded from ``start``, so it should be the row that varies least.
PACKET_SCHEMA = "address bigint, start bigint, rows array<binary>"

Table = Sequence[np.ndarray]


@dataclass(frozen=True)
class Router:
    """Multi-hop router for the addresses in ``range(addresses)``."""

    addresses: int
    fan_out: int = FAN_OUT

    @cached_property
    def spans(self) -> list[int]:
        """Number of addresses covered by one packet at each hop."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.addresses)
        return [
            math.ceil(self.addresses ** (1 / hops)) ** remaining_hops
            for remaining_hops in reversed(range(hops))
        ]

    def send(
        self,
        addresses: np.ndarray,
        table: Table,
        combine: Callable[[Table], Table] = list,
    ) -> Columns:
        """Build the first-hop packets for a table. ``combine`` can pre-aggregate the records within each packet."""
        return _build_packets(addresses, table, self.spans[0], combine)

    def relay(self, packets: DataFrame) -> DataFrame:
        """Forward packets until each targets a single address. The caller performs the final shuffle."""
        for span in self.spans[1:]:
            packets = map_arrow_batches(
                rebalance_by_address(packets), partial(_forward, span), PACKET_SCHEMA
            )
        return packets


def repartition_by_address(packets: DataFrame) -> DataFrame:
    """Repartition and sort packets so that those with the same address are contiguous in one partition."""
    return packets.repartition("address").sortWithinPartitions("address")


def rebalance_by_address(packets: DataFrame) -> DataFrame:
    """Like ``repartition_by_address``, but allow Spark to split a skewed address across partitions."""
    return packets.hint("rebalance", "address").sortWithinPartitions("address")


def receive(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each address in a partition with its decoded, coalesced tables. Packets may be empty."""
    for address, packets in groupby(iter_rows(batches), itemgetter("address")):
        yield address, coalesce_tables(
            decode_packet(packet) for packet in packets if packet["rows"]
        )


def encode_packet(address: int, table: Table) -> dict:
    """Encode a table as a packet. The table must have at least one column."""
    first, *rest = table
    return {
        "address": address,
        "start": first[0],
        "rows": [pack(zigzag_encode(first[1:] - first[:-1])), *map(pack, rest)],
    }


def decode_packet(packet: dict) -> np.ndarray:
    """Decode a packet into a table."""
    deltas, *rest = packet["rows"]
    return np.stack(
        [
            np.concatenate([[packet["start"]], zigzag_decode(unpack(deltas))]).cumsum(),
            *map(unpack, rest),
        ]
    )


def coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate tables horizontally into chunks of about ``COALESCE_SIZE`` columns."""
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += table.shape[1]
        if size >= COALESCE_SIZE:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    if len(values):
        # Downcast because NumPy sorts 8- and 16-bit integers in linear time.
        sort_keys = (values - values.min()).astype(np.min_scalar_type(np.ptp(values)))
        order = np.argsort(sort_keys, kind="stable")
        for start, stop in pairwise(run_offsets(sort_keys[order])):
            yield int(values[order[start]]), order[start:stop]


def _build_packets(
    addresses: np.ndarray,
    table: Table,
    span: int,
    combine: Callable[[Table], Table] = list,
) -> Columns:
    if span > 1:
        addresses, table = addresses // span, [
            *table,
            (addresses % span).astype(np.int64),
        ]
    packets = [
        encode_packet(group * span, combine([row.take(indices) for row in table]))
        for group, indices in group_indices(addresses)
    ]
    return {
        name: [packet[name] for packet in packets]
        for name in ("address", "start", "rows")
    }


def _forward(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for address, tables in receive(batches):
        for table in tables:
            yield _build_packets(address + table[-1], table[:-1], span)
