"""N-gram counting in Spark using compressed blocks instead of one row per n-gram.

A *count table* is a list of equal-length unsigned integer columns: the ``width`` word ids of an
n-gram, followed by additive counts. Each task pre-aggregates its data, partitions the result by the
leading bits of the n-gram hash, and shuffles each partition as a single row of a few bytes per
n-gram. Frequent n-grams cause no skew, since each task emits an n-gram only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rostra.llm.arrays import hash_columns, is_run_start, argsort_uint64

CountTable = list[np.ndarray]

BLOCK_SCHEMA = "shard long, records long, data binary"

_CODEC = "zstd"


@dataclass(frozen=True)
class ShardedCounter:
    """Aggregates tables of ``width`` id and ``sums`` count columns into ``2 ** shard_bits`` shards.

    Each stage partitions on at most ``fan_out_bits`` more bits, so blocks stay large regardless of
    the number of shards. Every additional ``fan_out_bits`` costs one more shuffle.
    """

    width: int
    sums: int
    shard_bits: int
    fan_out_bits: int = 8

    def first_blocks(self, counts: CountTable) -> pa.RecordBatch:
        """Pre-aggregate a task's counts into the input blocks for :meth:`by_shard`."""
        return self._blocks(counts, min(self.fan_out_bits, self.shard_bits))

    def by_shard(self, blocks: DataFrame) -> DataFrame:
        """Merge into one block per shard, including empty shards, with one record per n-gram."""
        for prefix_bits in range(self.fan_out_bits, self.shard_bits, self.fan_out_bits):
            salt = pmod(xxhash64("data"), 2 ** (self.shard_bits - prefix_bits))
            blocks = self._regrouped(
                blocks.withColumn("lane", salt), prefix_bits + self.fan_out_bits
            )
        shards = blocks.sparkSession.range(2**self.shard_bits)
        blocks = blocks.union(shards.select("id", lit(0), lit(b"")))
        return self._regrouped(blocks.withColumn("lane", lit(0)), self.shard_bits)

    def read(self, blocks: pa.Table | pa.RecordBatch) -> CountTable:
        """Deserialize the blocks and concatenate their records into one count table."""
        tables = [[np.zeros(0, np.uint8)] * (self.width + self.sums)]
        for num_records, data in zip(
            blocks["records"].to_pylist(), blocks["data"].to_pylist()
        ):
            if num_records:
                tables.append(
                    _deserialize_counts(num_records, data, self.width + self.sums)
                )
        return [np.concatenate(column) for column in zip(*tables)]

    def each(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, CountTable]]:
        """Yield the shard id and count table of each block."""
        for batch in batches:
            for row_index, shard in enumerate(batch["shard"].to_pylist()):
                yield shard, self.read(batch.slice(row_index, 1))

    def _regrouped(self, blocks: DataFrame, prefix_bits: int) -> DataFrame:
        def merge_blocks(group: pa.Table) -> pa.Table:
            merged = self._blocks(self.read(group), min(prefix_bits, self.shard_bits))
            return pa.table(merged) if len(merged) else group.drop_columns("lane")

        return blocks.groupBy("shard", "lane").applyInArrow(merge_blocks, BLOCK_SCHEMA)

    def _blocks(self, counts: CountTable, prefix_bits: int) -> pa.RecordBatch:
        hashes = hash_columns(counts[: self.width])
        hash_order = argsort_uint64(hashes)
        run_ends = np.flatnonzero(np.roll(is_run_start(hashes[hash_order]), -1))
        unique_rows = hash_order[run_ends]
        shard_ids = hashes[unique_rows] >> np.uint64(64 - prefix_bits)

        # Sort each block by the first word id so that delta encoding produces small values.
        first_ids = counts[0][unique_rows].astype(np.uint64)
        excess_bits = max(int(first_ids.max(initial=0)).bit_length() - 32, 0)
        output_order = argsort_uint64(
            shard_ids << np.uint64(32) | first_ids >> np.uint64(excess_bits)
        )
        columns = [column[unique_rows[output_order]] for column in counts[: self.width]]
        for column in counts[self.width :]:
            running_totals = np.cumsum(column[hash_order], dtype=np.uint64)[run_ends]
            columns.append(
                downcast_unsigned(np.diff(running_totals, prepend=np.uint64(0)))[
                    output_order
                ]
            )

        starts = np.flatnonzero(is_run_start(shard_ids))
        shard_slices = list(map(slice, starts, [*starts[1:], len(shard_ids)]))
        data = [
            _serialize_counts([column[shard_slice] for column in columns])
            for shard_slice in shard_slices
        ]
        return pa.record_batch(
            {
                "shard": shard_ids[starts].astype(np.int64),
                "records": np.diff(starts, append=len(shard_ids)),
                "data": pa.array(data, pa.binary()),
            }
        )


def downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def _serialize_counts(counts: CountTable) -> bytes:
    """Encode each column's byte width, then the compressed byte planes, low bytes first."""
    deltas = counts[0].copy()
    deltas[1:] -= counts[0][:-1]
    byte_planes = [
        column.view(np.uint8).reshape(len(column), -1).T
        for column in (deltas, *counts[1:])
    ]
    compressed = pa.compress(
        b"".join(plane.tobytes() for plane in byte_planes), _CODEC, asbytes=True
    )
    return bytes(map(len, byte_planes)) + compressed


def _deserialize_counts(num_records: int, data: bytes, num_columns: int) -> CountTable:
    byte_widths = data[:num_columns]
    decompressed = pa.decompress(
        data[num_columns:], num_records * sum(byte_widths), _CODEC
    )
    byte_planes = np.frombuffer(decompressed, np.uint8).reshape(-1, num_records)
    counts = []
    for byte_width in byte_widths:
        column = np.empty(num_records * byte_width, np.uint8)
        for byte_index in range(byte_width):
            column[byte_index::byte_width] = byte_planes[byte_index]
        counts.append(column.view(f"<u{byte_width}"))
        byte_planes = byte_planes[byte_width:]
    return [np.cumsum(counts[0], dtype=counts[0].dtype), *counts[1:]]
