"""Batch many small records into a few compressed rows for shuffling.

A corpus has about as many n-grams as words, and one Spark row per n-gram would take several times the
size of the text. Instead, a task batches all its records for a receiver group into one row, a packet.
Packets carry their sender id, and responses come back in request order, so they can omit the request.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattfold.llm.arrays import hash_rows, is_sorted, pack, stable_argsort, unpack

PACKET_FIELDS = pa.schema(
    {"address": pa.int64(), "origin": pa.int64(), "payload": pa.binary()}
)
PACKET_SCHEMA = from_arrow_schema(PACKET_FIELDS)


@dataclass(frozen=True)
class Route:
    """Routes packets to a fixed number of receiver groups.

    With more than ``fan_out`` receivers, packets would shrink to single records. In that case records
    go through several shuffle stages, each splitting them ``fan_out`` ways, as in a tree aggregation.
    """

    receivers: int
    fan_out: int = 1024

    def send(
        self, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Batch records (the rows of ``columns``) into packets routed to their receivers. Runs inside a task."""
        return self._split(
            sender, self.fan_out, [receivers, np.array([sender]), *columns]
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay packets until each packet's ``address`` is its final receiver."""
        num_buckets = self.fan_out
        while num_buckets < self.receivers:
            packets = self._relay(packets, num_buckets)
            num_buckets *= self.fan_out
        return packets

    def _relay(self, packets: DataFrame, num_buckets: int) -> DataFrame:
        def forward_packets(key: tuple, incoming: pa.Table) -> pa.Table:
            return self._split(
                key[1].as_py(),
                num_buckets * self.fan_out,
                _deserialize_packets(incoming),
            )

        salt = F.pmod(F.xxhash64("origin"), F.lit(ceil(self.receivers / num_buckets)))
        return packets.groupBy("address", salt).applyInArrow(
            forward_packets, PACKET_SCHEMA
        )

    def _split(
        self, origin: int, num_buckets: int, columns: list[np.ndarray]
    ) -> pa.Table:
        """Partition records into one packet per address.

        The first column holds the receivers and is dropped in the final stage. Length-1 columns are constants.
        """
        if num_buckets >= self.receivers:
            addresses, *columns = columns
        else:
            addresses = hash_rows(columns[:1]) % num_buckets
        order = stable_argsort(addresses)
        starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        sorted_columns = [
            column[order] if len(column) > 1 else column for column in columns
        ]
        payloads = [
            pack(
                *(
                    column[start:end] if len(column) > 1 else column
                    for column in sorted_columns
                )
            )
            for start, end in pairwise([*starts, len(order)])
        ]
        return pa.table(
            [addresses[order[starts]], [origin] * len(starts), payloads], PACKET_FIELDS
        )


def receive(packets: pa.Table) -> list[np.ndarray]:
    """Deserialize packets into a sender column followed by the record columns, sorted by sender."""
    columns = _deserialize_packets(packets)
    if is_sorted(columns[0]):
        return columns
    order = stable_argsort(columns[0])
    return [column[order] for column in columns]


def receive_responses(
    packets: pa.Table, receivers: np.ndarray, num_columns: int
) -> np.ndarray:
    """Return the ``num_columns`` response columns for the requests sent to ``receivers``, in request order."""
    responses = np.empty((num_columns, len(receivers)), np.int64)
    order = stable_argsort(receivers)
    for response_column, received_column in zip(
        responses, receive(packets)[1:] if len(receivers) else ()
    ):
        response_column[order] = received_column
    return responses


def _deserialize_packets(packets: pa.Table) -> list[np.ndarray]:
    unpacked = [
        np.broadcast_arrays(*unpack(payload))
        for payload in packets.sort_by("origin")["payload"].to_pylist()
    ]
    return [np.concatenate(chunks) for chunks in zip(*unpacked)]
