"""Versioned storage for job outputs, laid out as ``<root>/<layer>/<name>/<version>``."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparecast.sources.append_table import AppendTable
from sparecast.sources.csv_files import read_written_csv, write_csv
from sparecast.sources.filesystem import Location
from sparecast.sources.layout import PART, PartLayout
from sparecast.sources.merge_table import MergeTable, read_shards
from sparecast.sources.scratch import new_scratch_folder
from sparecast.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

DOCUMENT_FILE = "content.json"


class Layer(StrEnum):
    RAW = "raw"
    PROCESSED = "processed"
    MODELS = "models"
    PREDICTIONS = "predictions"
    METRICS = "metrics"
    FINAL = "final"
    QUARANTINE = "quarantine"
    REPORTS = "reports"


class Warehouse:
    """Stores tables and documents by layer and name. Each write atomically replaces the previous version.

    ``inputs`` is a fingerprint of the run's inputs. It is recorded with each output so that a restarted run
    can distinguish its own completed outputs from those of other inputs. If ``buckets`` is set, unpartitioned
    Parquet tables with a part number are bucketed using ``PartLayout``; reads detect the layout automatically.
    ``sorted_by`` maps a bucketed table's name to the sort columns that precede the part number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inputs: str | None = None,
        buckets: int | None = None,
        sorted_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_scratch_folder(spark, "output")
        )
        self.inputs = inputs
        self.buckets = buckets
        self.sorted_by = sorted_by or {}

    def versions(self, layer: Layer, name: str) -> VersionedFolder:
        return VersionedFolder(self.root / f"{layer}/{name}")

    def is_finished(self, layer: Layer, name: str) -> bool:
        """Return whether the output's current version was published with the same input fingerprint."""
        version = self.versions(layer, name).current()
        return version is not None and version.manifest.get("inputs") == self.inputs

    @contextmanager
    def new_version(
        self, layer: Layer, name: str, **manifest: Any
    ) -> Iterator[Location]:
        """Yield an empty version folder and publish it if the block succeeds."""
        versions = self.versions(layer, name)
        folder = versions.next_folder()
        yield folder
        versions.publish(folder, {"inputs": self.inputs, **manifest})
        log.info("published %s", folder.path)

    @contextmanager
    def draft(
        self,
        layer: Layer,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Write a table and yield the written data for validation. Publish it only if the block succeeds."""
        manifest = {"format": file_format, "schema": df.schema.jsonValue()}
        if (
            self.buckets
            and file_format == "parquet"
            and PART in df.columns
            and not partition_by
        ):
            manifest["layout"] = PartLayout.new(
                self.buckets, self.sorted_by.get(name, ())
            )._asdict()
        with self.new_version(layer, name, **manifest) as folder:
            if "layout" in manifest:
                PartLayout(**manifest["layout"]).write(df, folder)
            elif file_format == "csv":
                write_csv(df, folder.path, partition_by)
            else:
                df.write.format(file_format).partitionBy(*partition_by).save(
                    folder.path
                )
            yield self._load(Version(folder, manifest))

    def write(
        self,
        layer: Layer,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write and publish a table, optionally partitioned, and return a DataFrame over the written files."""
        with self.draft(layer, name, df, file_format, partition_by) as written_df:
            return written_df

    def merge_table(
        self, layer: Layer, name: str, schema: StructType, shard: Column
    ) -> MergeTable:
        """Return a copy-on-write table for large updates, which rewrite only the affected shards."""
        return MergeTable(self.versions(layer, name), schema, shard)

    def append_table(
        self,
        layer: Layer,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        rules: Mapping[str, str] | None = None,
    ) -> AppendTable:
        """Return a merge-on-read table for frequent small updates."""
        return AppendTable(self.versions(layer, name), schema, keys, rules)

    def read(self, layer: Layer, name: str) -> DataFrame:
        """Read the current version of a table, regardless of its storage layout."""
        versions = self.versions(layer, name)
        version = versions.require_current()
        if "parts" in version.manifest:
            return AppendTable(
                versions,
                _schema_from_manifest(version),
                version.manifest["keys"],
                version.manifest["rules"],
            ).read()
        if "shards" in version.manifest:
            return read_shards(
                versions.root,
                version.manifest["shards"].values(),
                _schema_from_manifest(version),
            )
        return self._load(version)

    def write_document(self, layer: Layer, name: str, document: Any) -> None:
        with self.new_version(layer, name) as folder:
            (folder / DOCUMENT_FILE).write_json(document)

    def read_document(self, layer: Layer, name: str) -> Any:
        return (
            self.versions(layer, name).require_current().folder / DOCUMENT_FILE
        ).read_json()

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's metrics and save them to the reports layer."""
        log.info("%s: %s", job, metrics)
        self.write_document(Layer.REPORTS, job, metrics)

    def _load(self, version: Version) -> DataFrame:
        schema = _schema_from_manifest(version)
        if "layout" in version.manifest:
            return PartLayout(**version.manifest["layout"]).read(version.folder, schema)
        if version.manifest["format"] == "csv":
            return read_written_csv(self.spark, version.folder.path, schema)
        return (
            self.spark.read.schema(schema)
            .format(version.manifest["format"])
            .load(version.folder.path)
        )


def _schema_from_manifest(version: Version) -> StructType:
    return StructType.fromJson(version.manifest["schema"])
