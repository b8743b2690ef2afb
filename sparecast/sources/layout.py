"""Tables bucketed by part and partitioned by year, so that downstream jobs avoid shuffles.

Tables with the same bucket count join on part without a shuffle, and windows and aggregations by part need no exchange.
A filter on a part reads one bucket, and a filter on a period reads only its year partitions. Spark tracks bucketing
only for catalog tables, so each stored version is also an external table, which later sessions re-register from its
manifest. The session's in-memory catalog is sufficient.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparecast.sources.filesystem import Location

PART, YEAR = "pn", "year"

# These are the largest tables, and zstd compresses them better than Snappy at about the same speed.
COMPRESSION = "zstd"


class PartLayout(NamedTuple):
    """A stored table's catalog name, bucket count and sort order. The table must have few rows per part."""

    table: str
    buckets: int
    order: Sequence[str] = (PART,)

    @classmethod
    def new(cls, buckets: int, sort_columns: Sequence[str] = ()) -> PartLayout:
        """Create a layout sorted by ``sort_columns``, then part, so filters on those columns can skip Parquet pages."""
        return cls(f"sparecast_{uuid.uuid4().hex}", buckets, (*sort_columns, PART))

    def write(self, df: DataFrame, table_dir: Location) -> None:
        """Write each bucket in a single task, as one sorted file per year if the table has a year column."""
        writer = (
            df.repartition(self.buckets, PART)
            .write.bucketBy(self.buckets, PART)
            .sortBy(*self.order)
        )
        table_writer = writer.partitionBy(YEAR) if YEAR in df.columns else writer
        table_writer.saveAsTable(
            self.table, "parquet", path=table_dir.qualified(), compression=COMPRESSION
        )

    def read(self, table_dir: Location, schema: StructType) -> DataFrame:
        spark = table_dir.spark
        is_partitioned = YEAR in schema.names
        if not spark.catalog.tableExists(self.table):
            path = table_dir.qualified().replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({schema.toNullable().toDDL()}) USING parquet"
                + (f" PARTITIONED BY ({YEAR})" if is_partitioned else "")
                + f" CLUSTERED BY ({PART}) SORTED BY ({', '.join(self.order)})"
                + f" INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            if is_partitioned:
                spark.catalog.recoverPartitions(self.table)
        return spark.table(self.table).select(*schema.names)


def list_stored_years(table_dir: Location) -> list[int]:
    """List a table's years from its partition directory names, without opening any files."""
    return sorted(
        int(match[1])
        for name in table_dir.children()
        if (match := re.fullmatch(f"{YEAR}=([0-9]+)", name))
    )


def in_period(monthly: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Filter to an inclusive date range. The extra year predicate enables partition pruning."""
    return monthly.where(
        F.col(YEAR).between(start.year, end.year)
        & F.col("part_date").between(start, end)
    )
