"""Lookup tables from 64-bit hashes to a few integers, stored as memory-mapped sorted arrays.

A table is sharded by the leading bits of the hash, with one file per shard. Each file is an array
of 64-bit integers: the entry count, the number of rank bits, the sorted entries, and the value rows.
Counts are highly repetitive, so rows are usually dictionary-encoded: an entry's low bits hold the
rank of its row among the distinct rows (Pauls and Klein, 2011), and an n-gram takes eight bytes in
total. With no rank bits, entry ``i`` maps to row ``i``. Lookups compare at least 48 bits of a hash
in addition to the shard bits.

On a mounted filesystem, tasks write and memory-map the files directly. Other storage may only be
accessible through Spark, which then writes the shards as Parquet and distributes them for each
executor to unpack.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rostra.llm.arrays import (
    hash_columns,
    is_run_start,
    argsort_uint64,
    interpolation_search,
)

SHARD_SCHEMA = "shard long, cells binary"

_MAX_RANK_BITS = 16
_MAX_MAPPED_FILES = 4096
_FILE_URI_SCHEME = "file:"


@dataclass(frozen=True)
class ShardedHashTable:
    """Handle to a stored table with ``width`` values per hash. ``folder`` is a URI.

    Spark identifies distributed files by ``name`` alone, so it must be unique per application.
    """

    folder: str
    name: str
    width: int
    shard_bits: int

    def write(
        self, shard: int, hashes: np.ndarray, values: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Build one shard and return its row for :meth:`finish`. Retries produce the same bytes."""
        keys = hashes << np.uint64(self.shard_bits)
        encoded = pa.array(hash_columns(values)).dictionary_encode()
        rank_bits = len(encoded.dictionary).bit_length()
        if rank_bits <= _MAX_RANK_BITS and 2 * len(encoded.dictionary) <= len(keys):
            ranks = encoded.indices.to_numpy()
            entries = np.sort(keys >> rank_bits << rank_bits | ranks.astype(np.uint64))
            row_indices = np.zeros(len(encoded.dictionary), np.int64)
            row_indices[ranks] = np.arange(len(ranks))
        else:
            rank_bits, row_indices = 0, argsort_uint64(keys)
            entries = keys[row_indices]

        rows = np.stack([column[row_indices] for column in values], axis=1)
        header = [len(entries), rank_bits]
        parts = (np.asarray(part, "<u8").tobytes() for part in (header, entries, rows))
        if self._is_mounted:
            _write_atomically(self._local_file(shard), parts)
        payload = None if self._is_mounted else b"".join(parts)
        return pa.record_batch(
            {"shard": [shard], "cells": pa.array([payload], pa.binary())}
        )

    def finish(self, shards: DataFrame) -> None:
        """Write all materialized shard rows as Parquet if tasks could not write them directly."""
        if not self._is_mounted:
            shards.select("shard", "cells").write.partitionBy("shard").parquet(
                self._uri
            )

    def share_with_workers(self, spark: SparkSession) -> None:
        """Make the finished table available for later tasks to memory-map."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self._uri, recursive=True)

    def mapped(self, shard: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Memory-map a shard and return its rank bits, entries and rows.

        Workers on the same machine share the mapped pages.
        """
        path = self._local_file(shard)
        if not self._is_mounted and not path.exists():
            (parquet_path,) = path.with_name(f"shard={shard}").glob("*.parquet")
            _write_atomically(
                path, pq.ParquetFile(parquet_path).read()["cells"].to_pylist()
            )
        with pa.memory_map(str(path)) as file:
            data = np.frombuffer(file.read_buffer(), "<u8")
        num_entries, rank_bits = data[:2].tolist()
        rows = data[2 + num_entries :].view(np.int64).reshape(-1, self.width)
        return rank_bits, data[2 : 2 + num_entries], rows

    @property
    def _uri(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def _is_mounted(self) -> bool:
        return self.folder.startswith(_FILE_URI_SCHEME)

    def _local_file(self, shard: int) -> Path:
        folder = (
            self._uri.removeprefix(_FILE_URI_SCHEME)
            if self._is_mounted
            else SparkFiles.get(self.name)
        )
        return Path(folder, f"{shard:06d}.bin")


def _write_atomically(path: Path, parts: Iterable[bytes]) -> None:
    """Write a temporary file and rename it, so concurrent writers never expose a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_suffix(f".{uuid.uuid4().hex}.draft")
    with temp_path.open("wb") as stream:
        stream.writelines(parts)
    temp_path.replace(path)


class HashLookup:
    """Per-task table reader. ``convert`` is applied to a shard's rows on load, not per lookup."""

    def __init__(
        self,
        table: ShardedHashTable,
        convert: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ):
        self._table, self._convert = table, convert
        self._absent = convert(np.zeros((1, table.width), np.int64))
        self._shards: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values of each hash, column by column. Missing hashes use a row of zeros."""
        # Sort the hashes so that each file is read once, sequentially.
        order = argsort_uint64(hashes)
        hashes = hashes[order]
        is_first = is_run_start(hashes)
        unique_hashes = hashes[is_first]
        shard_bits = self._table.shard_bits
        shards = unique_hashes >> np.uint64(64 - shard_bits)
        starts = np.flatnonzero(is_run_start(shards))
        keys_by_shard = np.split(unique_hashes << np.uint64(shard_bits), starts[1:])
        values = np.concatenate(
            list(map(self._search, shards[starts].tolist(), keys_by_shard))
        )
        inverse_indices = np.empty(len(hashes), np.int64)
        inverse_indices[order] = np.cumsum(is_first) - 1
        return values.take(inverse_indices, axis=0).T

    def _search(self, shard: int, keys: np.ndarray) -> np.ndarray:
        if shard not in self._shards:
            if len(self._shards) == _MAX_MAPPED_FILES:
                self._shards.popitem()
            rank_bits, entries, rows = self._table.mapped(shard)
            rows = np.concatenate([self._convert(rows), self._absent])
            self._shards[shard] = rank_bits, entries, rows
        rank_bits, entries, rows = self._shards[shard]
        if not len(entries):
            return self._absent.repeat(len(keys), axis=0)
        keys = keys >> rank_bits << rank_bits
        positions = np.minimum(interpolation_search(entries, keys), len(entries) - 1)
        ranks = entries.take(positions) ^ keys
        row_indices = np.where(
            ranks >> rank_bits, -1, ranks.view(np.int64) if rank_bits else positions
        )
        return rows.take(row_indices, axis=0)
