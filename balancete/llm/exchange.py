"""Multi-hop request/response exchange between corpus blocks and table shards, with bounded fan-out.

Block and shard counts both grow with the corpus. To avoid all-to-all messaging, each block sends at most FAN_OUT
messages, one per shard range. A relay collects one range's messages from neighbouring blocks, merges equal entries
and forwards them to narrower ranges, until each range is a single shard. Responses (one bit per entry) return along
the same path. Each hop therefore has at most about FAN_OUT rows per block, and two hops reach 16 million shards.
"""

import math
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import (
    from_binaries,
    unpack_bits,
    delta_decode,
    find_run_bounds,
    to_binaries,
    pack_bits,
    to_gaps,
)

FAN_OUT = 2**12

Entries = dict[str, np.ndarray]


class ExchangeSpec(Protocol):
    """Schema, sharding and merge logic for an exchange's entries. Any int64 `columns` must be sorted ascending."""

    columns: dict[str, np.dtype]
    shards: int

    def shard_of(self, entries: Entries) -> np.ndarray:
        """Return each entry's shard. Entries that are merged together must map to the same shard."""

    def pool(self, entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
        """Return the merged entries, each input's index into them, and a mask of the inputs flagged by this merge.

        An entry is also flagged if its merged entry is flagged at a later hop.
        """


class Exchange:
    """Routes messages for one `ExchangeSpec`. Each has a `sender`, a `route` and one binary per entry column."""

    def __init__(self, spec: ExchangeSpec):
        self.tally, self._hops = spec, 1
        while FAN_OUT**self._hops < spec.shards:
            self._hops += 1
        self._fan = math.ceil((spec.shards - 0.5) ** (1 / self._hops))

    def _routes(
        self, entries: Entries, hop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each message's route, the indices that sort the entries by route, and the message bounds."""
        routes = self.tally.shard_of(entries) // self._fan ** (self._hops - hop - 1)
        order = np.argsort(routes, kind="stable")
        bounds = find_run_bounds(routes[order])
        return routes[order[bounds[:-1]]], order, bounds

    def send(self, sender: int, entries: Entries, hop: int = 0) -> pa.Table:
        """Build a block's messages. Columns outside the spec are sent one hop only and returned with the responses."""
        routes, order, bounds = self._routes(entries, hop)
        encoded_columns = {
            name: (to_gaps if values.dtype == np.int64 else to_binaries)(
                values[order], bounds
            )
            for name, values in entries.items()
        }
        return pa.table(
            {"sender": np.full(len(routes), sender), "route": routes, **encoded_columns}
        )

    def flags(self, entries: Entries, responses: pa.Table, hop: int = 0) -> np.ndarray:
        """Decode the responses to a block's messages into one flag per entry, in the original entry order."""
        _, order, bounds = self._routes(entries, hop)
        flags = np.empty(len(order), bool)
        flags[order] = unpack_bits(
            responses.sort_by("route")["flags"].combine_chunks(), bounds
        )
        return flags

    def _received(self, messages: pa.Table) -> tuple[Entries, np.ndarray]:
        entries = {}
        for name, dtype in self.tally.columns.items():
            encoded = messages[name].combine_chunks()
            entries[name], bounds = (
                delta_decode(encoded)
                if dtype == np.int64
                else from_binaries(encoded, dtype)
            )
        return entries, bounds

    def answers(self, messages: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per message, with `flags` replacing the spec's columns. Entries merge in sender order."""
        passthrough_cols = messages.drop(*self.tally.columns).columns
        response_schema = messages.select(
            *passthrough_cols, F.lit(None).cast("binary").alias("flags")
        ).schema

        def build_responses(
            requests: pa.Table, downstream_responses: pa.Table | None
        ) -> pa.Table:
            requests = requests.sort_by("sender")
            entries, bounds = self._received(requests)
            merged, inverse_indices, flags = self.tally.pool(entries)
            if downstream_responses is not None:
                flags |= self.flags(merged, downstream_responses, hop + 1)[
                    inverse_indices
                ]
            return requests.select(passthrough_cols).append_column(
                "flags", pack_bits(flags, bounds)
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            merged, *_ = self.tally.pool(self._received(requests.sort_by("sender"))[0])
            return self.send(requests["relay"][0].as_py(), merged, hop + 1)

        if hop + 1 == self._hops:
            return messages.groupBy("route").applyInArrow(
                lambda requests: build_responses(requests, None), response_schema
            )
        relayed = messages.withColumn("relay", F.expr(f"sender div {self._fan}"))
        request_schema = messages.select("sender", "route", *self.tally.columns).schema
        responses = self.answers(
            relayed.groupBy("relay", "route").applyInArrow(
                forward_requests, request_schema
            ),
            hop + 1,
        )
        responses_by_relay = responses.withColumn(
            "range", F.expr(f"route div {self._fan}")
        ).groupBy("sender", "range")
        return (
            relayed.toDF(*relayed.columns)
            .groupBy("relay", "route")
            .cogroup(responses_by_relay)
            .applyInArrow(build_responses, response_schema)
        )
