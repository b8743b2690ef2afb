"""Detect which files of a growing export have not been ingested yet, even if files are renamed, moved or archived.

The ledger has one row per file ever seen: its ``path`` relative to the export, its ``state`` (size and modification
time) and its ``content`` (a digest of its rows). Files with a known path and state are not read again. Other files are
identified by their digest, which is independent of file name and row order. ``is_counted`` marks the files that were
ingested; the rest are duplicates of those.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.errors import DataCheckError
from sparecast.functions.arithmetic import row_count
from sparecast.operators.frames import alias_columns
from sparecast.sources.filesystem import Location
from sparecast.sources.records import file_id
from sparecast.sources.scratch import materialize

CONTENT_DIGEST_TYPE = (
    "struct<n_rows: long, total: decimal(30, 0), least: long, greatest: long>"
)
LEDGER_SCHEMA = (
    f"path string, state string, content {CONTENT_DIGEST_TYPE}, is_counted boolean"
)
FILE_KEY = ["path", "state"]

# Reads the given files and returns each row's ``file`` id and the ``hash`` of its values.
RowHashReader = Callable[[list[str]], DataFrame]


class IngestionPlan(NamedTuple):
    """The files to ingest, whether this is a full reload, and the ledger after ingestion."""

    files: list[str]
    starts_over: bool
    ledger: DataFrame


def plan_ingestion(
    export: Location, ledger: DataFrame, read_row_hashes: RowHashReader
) -> IngestionPlan | None:
    """Plan the ingestion of an export's changes since the ledger was written. Return None if there are no unseen files.

    Duplicates of previously ingested files are skipped, but identical files in the same batch are all ingested. If an
    ingested file was overwritten, plan a full reload from the current files. Raise ``DataCheckError`` if a reload is
    needed while other ingested files are missing, or if new files contain a missing file's rows, as after a compaction.
    """
    relative_path = F.substr(F.col("_metadata.file_path"), F.lit(len(export.uri()) + 1))
    listing = export.files(file_id().alias("file"), relative_path.alias("within")).toDF(
        "uri", "state", "file", "path"
    )
    current_files = materialize(listing.join(ledger, FILE_KEY, "left"))
    is_unseen = F.col("is_counted").isNull()
    if not (unseen_uris := _collect_uris(current_files.where(is_unseen))):
        return None
    hashes = read_row_hashes(unseen_uris)
    with_digests = current_files.join(
        _compute_file_digests(hashes), "file", "left"
    ).withColumn("content", F.coalesce("content", "digest"))
    ingested_files = ledger.where(F.col("is_counted") & F.col("content").isNotNull())
    digest_counts = ingested_files.groupBy("content").agg(
        row_count().alias("n_counted")
    )
    current_files = materialize(with_digests.join(digest_counts, "content", "left"))

    missing_files = materialize(
        ingested_files.join(current_files, "content", "left_anti")
    )
    has_new_content = F.col("n_counted").isNull()
    if not missing_files.isEmpty():
        if overwritten := missing_files.join(
            current_files.where(is_unseen), "path", "left_semi"
        ).first():
            if not missing_files.join(current_files, "path", "left_anti").isEmpty():
                _raise_export_error(
                    f"{export.path}{overwritten.path} changed after it was merged, and other merged files are gone"
                )
            duplicate_rank = F.row_number().over(
                Window.partitionBy("content").orderBy("path")
            )
            rebuilt_ledger = current_files.withColumn(
                "is_counted", has_new_content | (duplicate_rank <= F.col("n_counted"))
            )
            return IngestionPlan(
                _collect_uris(rebuilt_ledger.where("is_counted")),
                True,
                rebuilt_ledger.select(*ledger.columns),
            )
        _check_no_reingested_rows(
            missing_files,
            hashes.join(current_files.where(has_new_content), "file", "left_semi"),
            export,
        )
    new_entries = current_files.where(is_unseen).withColumn(
        "is_counted", has_new_content
    )
    return IngestionPlan(
        _collect_uris(new_entries.where("is_counted")),
        False,
        ledger.union(new_entries.select(*ledger.columns)),
    )


def _compute_file_digests(hashes: DataFrame) -> DataFrame:
    aggs = {"n_rows": row_count(), "total": F.sum(F.col("hash").cast("decimal(20, 0)"))}
    aggs |= {"least": F.min("hash"), "greatest": F.max("hash")}
    return hashes.groupBy("file").agg(F.struct(*alias_columns(aggs)).alias("digest"))


def _check_no_reingested_rows(
    missing_files: DataFrame, new_rows: DataFrame, export: Location
) -> None:
    """Raise if the new rows contain both the minimum and the maximum row hash of a missing file."""
    min_max_hashes = missing_files.select(
        *FILE_KEY, F.explode(F.array("content.least", "content.greatest")).alias("hash")
    )
    matched_hashes = (
        new_rows.join(min_max_hashes, "hash", "left_semi").select("hash").distinct()
    )
    if (
        reingested := min_max_hashes.join(matched_hashes, "hash")
        .groupBy(*FILE_KEY)
        .count()
        .where(F.col("count") == 2)
        .first()
    ):
        _raise_export_error(
            f"{export.path}{reingested.path} is gone, and its rows have come again in other files"
        )


def _raise_export_error(reason: str) -> None:
    raise DataCheckError(
        f"{reason}; restore the files, or ask for a rebuild if the export is complete"
    )


def _collect_uris(files: DataFrame) -> list[str]:
    return sorted(uri for (uri,) in files.select("uri").collect())
