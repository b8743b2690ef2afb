"""A sharded table with exactly-once merges that rewrite only the affected shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from sparecast.errors import DataCheckError
from sparecast.sources.filesystem import Location
from sparecast.sources.scratch import temporary_table
from sparecast.sources.versions import VersionedFolder

SHARD_COLUMN = "shard"

# Takes the existing rows of the affected shards and their updates, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def read_shards(
    root: Location, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given shard folders, or return an empty DataFrame if there are none."""
    paths = [f"{root.path}/{folder}" for folder in folders]
    if not paths:
        return root.spark.createDataFrame([], schema).limit(0)
    return root.spark.read.schema(schema).parquet(*paths)


def is_new_load(applied: Mapping[str, int], feed: str, position: int) -> bool:
    """Return whether the load has yet to be applied. Raise if the feed's position has moved backwards."""
    last_position = applied.get(feed)
    if last_position is not None and last_position > position:
        raise DataCheckError(
            f"feed {feed!r} went back from position {last_position} to {position}"
        )
    return last_position != position


class MergeTable:
    """A table of Parquet shards, with a manifest that tracks each shard's current folder and the applied loads.

    ``shard`` derives a short alphanumeric shard ID from a row's key, such as its quarter or a hash
    bucket; its cardinality must not grow with the row count. A single manifest commits both the data
    and the feed position, so an interrupted write leaves either the old or the new table.
    """

    def __init__(self, versions: VersionedFolder, schema: StructType, shard: Column):
        self.versions = versions
        self.schema = schema
        self.shard = shard.cast("string")

    def applied(self) -> dict[str, int]:
        """Return the last merged position of each feed."""
        return self._manifest()["applied"]

    def read(self) -> DataFrame:
        return self._read(self._manifest()["shards"].values())

    def replace(self, df: DataFrame, feed: str) -> None:
        """Overwrite the table with ``df`` and reset its load history."""
        self._publish(df, kept={}, applied={feed: 0})

    def merge(
        self, updates: DataFrame, merge_fn: MergeFunction, feed: str, position: int = 0
    ) -> bool:
        """Merge a load and advance ``feed`` to ``position``. Return False if the load was already applied."""
        manifest = self._manifest()
        shards = manifest["shards"]
        if not is_new_load(manifest["applied"], feed, position):
            return False
        applied = {**manifest["applied"], feed: position}
        if not shards:
            self._publish(merge_fn(self._read([]), updates), {}, applied)
            return True
        with temporary_table(updates) as staged_df:
            affected_ids = {
                shard_id
                for (shard_id,) in staged_df.select(self.shard).distinct().collect()
            }
            existing_df = self._read(
                folder
                for shard_id, folder in shards.items()
                if shard_id in affected_ids
            )
            unchanged_shards = {
                shard_id: folder
                for shard_id, folder in shards.items()
                if shard_id not in affected_ids
            }
            self._publish(merge_fn(existing_df, staged_df), unchanged_shards, applied)
        return True

    def _manifest(self) -> dict[str, dict]:
        version = self.versions.current()
        return version.manifest if version else {"shards": {}, "applied": {}}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return read_shards(self.versions.root, folders, self.schema)

    def _publish(
        self, df: DataFrame, kept: dict[str, str], applied: dict[str, int]
    ) -> None:
        folder = self.versions.next_folder()
        sharded_df = df.select(*self.schema.names, self.shard.alias(SHARD_COLUMN))
        # Unlike repartition, rebalance splits a large shard across several tasks.
        sharded_df.hint("rebalance", SHARD_COLUMN).write.partitionBy(
            SHARD_COLUMN
        ).parquet(folder.path)
        written_shards = {
            name.removeprefix(f"{SHARD_COLUMN}="): f"{folder.name}/{name}"
            for name in folder.children()
            if name.startswith(f"{SHARD_COLUMN}=")
        }
        manifest = {
            "shards": {**kept, **written_shards},
            "applied": applied,
            "schema": self.schema.jsonValue(),
        }
        self.versions.publish(folder, manifest)
