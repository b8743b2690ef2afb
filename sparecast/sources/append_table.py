"""An append-only table with exactly-once loads, where write cost is proportional to the size of the load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparecast.sources.merge_table import is_new_load, read_shards
from sparecast.sources.versions import VersionedFolder

# Compact this many shards of one level into a single shard of the next, which limits write amplification.
PARTS_PER_LEVEL = 16


class AppendTable:
    """A table of Parquet shards, with a manifest that tracks the shards and the applied loads.

    Reads merge the rows of each key using ``rules``: one SQL aggregate per column, which must give the same result
    when reapplied to partial aggregates. Without keys, all rows are kept. Columns with a leading underscore are
    internal to the rules. One manifest commits a load's rows and position atomically, so a crash leaves either the
    old or the new table.
    """

    def __init__(
        self,
        versions: VersionedFolder,
        schema: StructType,
        keys: Sequence[str] = (),
        rules: Mapping[str, str] | None = None,
    ):
        self.versions = versions
        self.schema = schema
        self.keys = list(keys)
        self.rules = dict(rules or {})

    def read(self) -> DataFrame:
        """Return one merged row per key, or all rows if the table has no keys."""
        return self._combine(self._state()["parts"]).drop(
            *(name for name in self.schema.names if name[0] == "_")
        )

    def append(self, rows: DataFrame, feed: str, position: int) -> bool:
        """Append the load that advances ``feed`` to ``position``. Return False if it was already applied."""
        state = self._state()
        if not is_new_load(state["applied"], feed, position):
            return False
        parts = self._publish(
            rows, 0, state["parts"], applied := {**state["applied"], feed: position}
        )
        while (
            len(to_compact := list(parts)[-PARTS_PER_LEVEL:]) == PARTS_PER_LEVEL
            and parts[to_compact[0]] == parts[to_compact[-1]]
        ):
            retained_parts = {
                name: level for name, level in parts.items() if name not in to_compact
            }
            parts = self._publish(
                self._combine(to_compact),
                parts[to_compact[0]] + 1,
                retained_parts,
                applied,
            )
        return True

    def start_over(self, feed: str, position: int) -> None:
        """Truncate the table and reset its load history, unless this position was already applied."""
        if is_new_load(self._state()["applied"], feed, position):
            self._publish(self._combine([]), 0, {}, {feed: position})

    def _state(self) -> dict[str, Any]:
        version = self.versions.current()
        return version.manifest if version else {"parts": {}, "applied": {}}

    def _combine(self, parts: Sequence[str]) -> DataFrame:
        rows = read_shards(self.versions.root, parts, self.schema)
        if not self.keys:
            return rows
        merged = rows.groupBy(*self.keys).agg(
            *(F.expr(rule).alias(name) for name, rule in self.rules.items())
        )
        return merged.select(*self.schema.names)

    def _publish(
        self,
        rows: DataFrame,
        level: int,
        retained_parts: dict[str, int],
        applied: dict[str, int],
    ) -> dict[str, int]:
        version_dir = self.versions.next_folder()
        rows.select(*self.schema.names).write.parquet(version_dir.path)
        metadata = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "rules": self.rules,
        }
        self.versions.publish(
            version_dir,
            {
                "parts": (parts := {**retained_parts, version_dir.name: level}),
                "applied": applied,
                **metadata,
            },
        )
        return parts


def rules_for_columns(agg_template: str, columns: Sequence[str]) -> dict[str, str]:
    """Build the same aggregation rule for each column, substituting the column name for ``{}``."""
    return {name: agg_template.format(name) for name in columns}
