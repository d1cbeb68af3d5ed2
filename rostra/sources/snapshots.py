"""Collections of named tables that are published atomically as snapshots.

A run writes its Parquet folders under a unique run ID and then commits a manifest that lists the
folders of every table::

    OUTPUT/run-<id>/<table>.parquet/
    OUTPUT/_snapshots/000000001.json

Readers only use the latest manifest, so an interrupted run is never visible, and nothing is ever
overwritten. Unchanged folders are referenced rather than copied, so appending a day's allocations
writes only that day's data, not the whole table. As a result, every folder that a snapshot
references must be retained for as long as the snapshot is.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from rostra.session import run_concurrently
from rostra.sources import files
from rostra.sources.buckets import BucketSpec
from rostra.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Table:
    """A table made up of ordered Parquet folders, followed by any unsaved rows.

    With an ``upsert_key``, a later row replaces an earlier one that has the same key. The first
    folder may be bucketed per ``buckets``; joins only benefit while it is the only folder.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    unsaved: DataFrame | None = None
    upsert_key: tuple[str, ...] = ()
    buckets: BucketSpec | None = None

    def write_unsaved(self, folder: str) -> None:
        if self.buckets and not self.folders:
            self.buckets.write(self.unsaved, folder)
        else:
            self.unsaved.write.parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.buckets and len(self.folders) == 1 and self.unsaved is None:
            return self.buckets.read(spark, self.folders[0], self.schema)
        layers = (
            [[folder] for folder in self.folders] if self.upsert_key else [self.folders]
        )
        dfs = [
            spark.read.schema(self.schema).parquet(*layer) for layer in layers if layer
        ]
        if self.unsaved is not None:
            dfs.append(self.unsaved)
        if len(dfs) == 1 or not self.upsert_key:
            return reduce(DataFrame.unionByName, dfs)
        layer_dfs = [df.withColumn("_layer", lit(i)) for i, df in enumerate(dfs)]
        value_columns = [
            name for name in self.schema.names if name not in self.upsert_key
        ]
        latest_values = [max_by(name, "_layer").alias(name) for name in value_columns]
        merged_df = (
            reduce(DataFrame.unionByName, layer_dfs)
            .groupBy(*self.upsert_key)
            .agg(*latest_values)
        )
        return merged_df.select(self.schema.names)


class Tables(Mapping[str, DataFrame]):
    """An immutable mapping of table names to DataFrames, published with metadata in ``facts``.

    ``basis`` is the root folder and number of the parent snapshot, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Table | DataFrame] | None = None,
        facts: Mapping[str, object] | None = None,
        basis: tuple[str, int] | None = None,
    ):
        self.spark = spark
        self.basis = basis
        self.facts = dict(facts or {})
        self._tables = {
            name: (
                table
                if isinstance(table, Table)
                else Table(table.schema, unsaved=table)
            )
            for name, table in (tables or {}).items()
        }
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._tables[name].read(self.spark)
            if TOMBSTONE_COLUMN in df.columns:
                df = df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            self._frames[name] = df
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> tuple[str, ...]:
        """Return the folders that contain a table's persisted data."""
        return self._tables[name].folders

    def stored_bytes(self, name: str) -> int | None:
        """Return the total size of a table's files, or None if it has unsaved rows."""
        if self._tables[name].unsaved is not None:
            return None
        return sum(
            files.get_size_bytes(self.spark, folder) for folder in self.folders(name)
        )

    def version(self, names: Sequence[str]) -> str | None:
        """Return a hash of the named tables' file metadata, or None if any has unsaved rows."""
        if any(self._tables[name].unsaved is not None for name in names):
            return None
        statuses = [
            files.list_file_statuses(self.spark, path)
            for name in names
            for path in self.folders(name)
        ]
        return hashlib.sha256(json.dumps(statuses).encode()).hexdigest()

    def only(self, names: Iterable[str]) -> "Tables":
        """Select the named tables, ignoring any that do not exist."""
        selected = {name: self._tables[name] for name in names if name in self}
        return Tables(self.spark, selected, self.facts, self.basis)

    def with_facts(self, **facts: object) -> "Tables":
        return Tables(self.spark, self._tables, self.facts | facts, self.basis)

    def replace(self, **tables: Table | DataFrame) -> "Tables":
        """Add new tables or overwrite existing ones."""
        return Tables(self.spark, self._tables | tables, self.facts, self.basis)

    def append(self, **additions: DataFrame) -> "Tables":
        """Append rows to tables, creating any that do not exist."""
        updated = {}
        for name, df in additions.items():
            table = self._tables.get(name) or Table(df.schema)
            unsaved_df = df if table.unsaved is None else table.unsaved.unionByName(df)
            updated[name] = replace(table, unsaved=unsaved_df)
        return self.replace(**updated)

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> "Tables":
        """Upsert ``df`` into a table on ``key_columns``. ``df`` must have one row per key."""
        table = self._tables.get(name) or Table(df.schema)
        if table.unsaved is not None:
            df = df.unionByName(table.unsaved.join(df, list(key_columns), "left_anti"))
        return self.replace(
            **{name: replace(table, unsaved=df, upsert_key=tuple(key_columns))}
        )

    def with_at_most(self, folders: int) -> "Tables":
        """Compact each table's latest data so it is published in at most ``folders`` folders."""
        compacted, num_retained = {}, folders - 1
        for name, table in self._tables.items():
            if len(table.folders) + (table.unsaved is not None) > folders:
                merged_df = replace(table, folders=table.folders[num_retained:]).read(
                    self.spark
                )
                compacted[name] = replace(
                    table, folders=table.folders[:num_retained], unsaved=merged_df
                )
        return self.replace(**compacted)

    def publish(self, output_dir: str | None = None) -> "Tables":
        """Write unsaved rows, commit a new snapshot and return the tables read back from it.

        Raises ``FileExistsError`` if a concurrent run has published from the same parent snapshot,
        to avoid losing that run's changes. It is also raised if the folder contains only unrelated
        tables, which the new snapshot would hide.
        """
        root = files.qualify_path(
            self.spark, resolve_output_folder(self.spark, output_dir)
        )
        snapshot_number = self._next_number(root)
        run_dir = f"run-{uuid.uuid4().hex}"
        entries, write_tasks = {}, []
        for name, table in self._tables.items():
            folders = [folder.removeprefix(f"{root}/") for folder in table.folders]
            if table.unsaved is not None:
                folders.append(f"{run_dir}/{name}.parquet")
                write_tasks.append(
                    partial(table.write_unsaved, f"{root}/{folders[-1]}")
                )
            entries[name] = {
                "schema": table.schema.jsonValue(),
                "folders": folders,
                "upsert_key": table.upsert_key,
                "buckets": table.buckets,
            }
        run_concurrently(self.spark, write_tasks)
        manifest = {"tables": entries, "facts": self.facts}
        files.create_text_file_atomically(
            self.spark, _manifest_path(root, snapshot_number), json.dumps(manifest)
        )
        log.info("published snapshot %d of %s", snapshot_number, root)
        return _load_from_manifest(self.spark, root, snapshot_number, manifest)

    def _next_number(self, root: str) -> int:
        if self.basis and self.basis[0] == root:
            return self.basis[1] + 1
        latest = open_snapshot(self.spark, root)
        if latest and latest.keys().isdisjoint(self):
            raise FileExistsError(f"{root} holds other tables: {', '.join(latest)}")
        return latest.basis[1] + 1 if latest.basis else 1


def open_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Open the latest snapshot in ``folder``, or return an empty ``Tables`` if there is none."""
    root = files.qualify_path(spark, str(folder))
    snapshot_number = _get_latest_snapshot_number(spark, root)
    if not snapshot_number:
        return Tables(spark)
    manifest = json.loads(files.read_text(spark, _manifest_path(root, snapshot_number)))
    return _load_from_manifest(spark, root, snapshot_number, manifest)


def compact(spark: SparkSession, folder: str) -> Tables:
    """Republish the latest snapshot with each table compacted into a single folder."""
    return open_snapshot(spark, folder).with_at_most(folders=1).publish(folder)


def _manifest_path(root: str, snapshot_number: int) -> str:
    return f"{root}/_snapshots/{snapshot_number:09d}.json"


def _get_latest_snapshot_number(spark: SparkSession, root: str) -> int:
    names = files.list_names(spark, f"{root}/_snapshots")
    return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)


def _load_from_manifest(
    spark: SparkSession, root: str, snapshot_number: int, manifest: dict
) -> Tables:
    tables = {
        name: Table(
            StructType.fromJson(entry["schema"]),
            tuple(
                path if ":" in path else f"{root}/{path}" for path in entry["folders"]
            ),
            upsert_key=tuple(entry["upsert_key"]),
            buckets=entry["buckets"] and BucketSpec(*entry["buckets"]),
        )
        for name, entry in manifest["tables"].items()
    }
    return Tables(spark, tables, manifest["facts"], (root, snapshot_number))
