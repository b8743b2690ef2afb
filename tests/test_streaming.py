"""Tests that streaming output is independent of row arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparecast.sources.warehouse import Layer, Warehouse
from sparecast.streaming import jobs
from sparecast.streaming.runner import StreamOptions
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_matches_reference_sql, run_sql
from tests.stopping import stopped_before_publishing
from tests.tables import demand_row, report_row, write_tables

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

# Source and sink table for each job.
STREAMS = {
    "stream_monthly_demand": ("demand_detail", "processed/live_monthly_demand"),
    "stream_demand_classes": ("demand_detail", "processed/live_demand_classes"),
    "stream_monthly_quotes": ("market_quotes", "processed/live_monthly_quotes"),
    "stream_forecast_monitor": ("model_predictions", "metrics/live_forecast_monitor"),
    "stream_latest_reports": ("market_reports", "processed/live_report_figures"),
}
INVALID_ROW_PREDICATES = {
    "market_quotes": "NOT coalesce(regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])'), false)",
    "market_reports": "file_name IN ('empty.txt', 'error.txt', 'nameless.txt')",
}


@pytest.mark.parametrize("name", STREAMS)
def test_rows_are_processed_exactly_once_across_restarts_and_new_files(
    spark, tmp_path, output, name
):
    job, (source, sink) = getattr(jobs, name), STREAMS[name]
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    random.Random(1).shuffle(rows)
    data_dir = write_tables(tmp_path, **tables)
    for file_index in range(3):
        write_tables(tmp_path, **{source: rows[file_index::4]})

    # Simulate two crashes: the first batch is merged but not acknowledged; the second is written but not published.
    for version, crash_after_publish in (("v00001", True), ("v00002", False)):
        with (
            stopped_before_publishing(
                f"{sink}/{version}", just_after=crash_after_publish
            ),
            pytest.raises(StreamingQueryException, match="stopped at"),
        ):
            job(spark, data_dir, output, ONE_FILE_PER_BATCH)
    assert_matches_reference_sql(
        job(spark, data_dir, output, ONE_FILE_PER_BATCH), data_dir, name
    )

    write_tables(tmp_path, **{source: rows[3::4]})
    assert_matches_reference_sql(job(spark, data_dir, output), data_dir, name)

    if source in INVALID_ROW_PREDICATES:
        quarantined_df = Warehouse(spark, output).read(
            Layer.QUARANTINE, Path(sink).name
        )
        assert (
            quarantined_df.count()
            == run_sql(
                data_dir, f"FROM {source} WHERE {INVALID_ROW_PREDICATES[source]}"
            ).num_rows
        )


def test_late_arriving_older_report_is_counted_but_does_not_replace_latest(
    spark, tmp_path, output
):
    for day in (9, 2):
        lines = [
            "Part Number - 007",
            "Month\t11/25",
            "Part Number Inquiries",
            "End User",
            f"Companies\t{day}",
        ]
        data_dir = write_tables(
            tmp_path, market_reports=[report_row(f"day {day}", day, lines)]
        )
        latest = jobs.stream_latest_reports(spark, data_dir, output).first()
    assert (
        latest.n_files,
        latest.file_name,
        latest.eu_companies,
        latest.market_tightness_eu,
    ) == (2, "day 9", 9, None)


def test_stream_starts_with_empty_source_directory(spark, tmp_path, output):
    (tmp_path / "demand_detail.parquet").mkdir()
    assert jobs.stream_monthly_demand(spark, str(tmp_path), output).count() == 0


@pytest.mark.parametrize("name", ["stream_monthly_demand", "stream_demand_classes"])
def test_small_batch_does_not_rewrite_existing_rows(spark, tmp_path, output, name):
    for num_parts in (5000, 100):
        data_dir = write_tables(
            tmp_path,
            demand_detail=[
                demand_row(str(pn), 1, eu_inquiries=1) for pn in range(num_parts)
            ],
        )
        assert getattr(jobs, name)(spark, data_dir, output).count() == 5000
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output, STREAMS[name][1]).glob("*/*.parquet")
        )
        == 5100
    )
