"""Declared schemas of the input tables. Part numbers are always strings, to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sparecast.functions.forecasts import model_columns

# eu: end users; neu: non-end users; oh: overhauls; sources: sellers or shops.
DEMAND_COUNTS = (
    "eu_companies",
    "eu_inquiries",
    "neu_companies",
    "neu_inquiries",
    "total_sources",
    "total_quantity",
    "oh_eu_companies",
    "oh_eu_inquiries",
    "oh_neu_companies",
    "oh_neu_inquiries",
    "oh_sources",
)
QUOTE_QUANTITIES = ("qty_requested", "qty_quoted")
QUOTE_STOCKS = ("stock_ready", "stock_not_ready")

MODELS = ("a", "b")
FORECAST_COLUMNS = tuple(name for model in MODELS for name in model_columns(model))

TRAIN = "Train"
VALIDATION = "Validation"
TEST = "Test"


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


SCHEMAS = {
    "demand_detail": StructType(
        _fields(StringType(), "pn", "provided_pn", "description")
        + _fields(DateType(), "part_date")
        + _fields(LongType(), *DEMAND_COUNTS)
        + _fields(TimestampNTZType(), "loaded_at")
    ),
    "pn_assignments": StructType(_fields(StringType(), "pn", "type_code", "app_code")),
    "market_quotes": StructType(
        _fields(StringType(), "pn", "month_text")
        + _fields(LongType(), *QUOTE_QUANTITIES, *QUOTE_STOCKS)
    ),
    "quote_csv_lines": StructType(
        _fields(StringType(), "file_name")
        + _fields(LongType(), "line_no")
        + _fields(StringType(), "line_text")
    ),
    "fleet_register": StructType(
        _fields(LongType(), "aircraft_id")
        + _fields(StringType(), "aircraft_family", "build_year", "search_age")
        + _fields(StringType(), "country", "category", "operated_type")
        + _fields(StringType(), "current_operator", "current_owner", "current_manager")
        + _fields(
            StringType(), "ownership_type", "lease_type", "lease_start", "order_date"
        )
    ),
    "model_predictions": StructType(
        _fields(StringType(), "pn")
        + _fields(IntegerType(), "month_index")
        + _fields(StringType(), "dataset")
        + _fields(DoubleType(), "actual", *FORECAST_COLUMNS)
    ),
    "sweep_trials": StructType(
        _fields(LongType(), "trial_id", "sweep_id")
        + _fields(StringType(), "search_method")
        + _fields(IntegerType(), "d_model", "nhead", "num_layers")
        + _fields(DoubleType(), "lr", "dropout", "val_mae")
    ),
    "market_reports": StructType(
        _fields(StringType(), "file_name")
        + _fields(TimestampNTZType(), "fetched_at")
        + _fields(StringType(), "report_text")
    ),
    "app_family_map": StructType(_fields(StringType(), "app_code", "aircraft_family")),
    "major_families": StructType(_fields(StringType(), "aircraft_family")),
}

# Maps column names to their headers in the suppliers' CSV sheets.
SHEET_TITLES = {
    "demand_detail": {
        "pn": "Stripped Part Number",
        "provided_pn": "Provided Part Number",
        "description": "Description",
        "part_date": "Part Date",
        "eu_companies": "End User Companies",
        "eu_inquiries": "End User Inquiries",
        "neu_companies": "Non-End User Companies",
        "neu_inquiries": "Non-End User Inquiries",
        "total_sources": "Total Sources",
        "total_quantity": "Total Quantity",
        "oh_eu_companies": "Overhaul End User Companies",
        "oh_eu_inquiries": "Overhaul End User Inquiries",
        "oh_neu_companies": "Overhaul Non-End User Companies",
        "oh_neu_inquiries": "Overhaul Non-End User Inquiries",
        "oh_sources": "Overhaul Sources",
    },
    "fleet_register": {
        "aircraft_family": "Aircraft Family",
        "build_year": "Build Year",
        "search_age": "Search Age",
        "country": "Operated For Country",
        "category": "Operated For Category",
        "operated_type": "Operated For Type",
        "current_operator": "Current Operator",
        "current_owner": "Current Owner",
        "current_manager": "Current Manager",
        "ownership_type": "Ownership Type",
        "lease_type": "Lease Type",
        "lease_start": "Current Lease Start",
        "order_date": "Original Order Date",
    },
    "pn_assignments": {
        "pn": "P/N",
        "type_code": "P/N Type Code",
        "app_code": "P/N Application Code",
    },
    "market_quotes": {
        "pn": "P/N",
        "month_text": "DATE",
        "qty_requested": "Qty Requested",
        "qty_quoted": "Qty Quoted",
        "stock_ready": "STOCK_READY",
        "stock_not_ready": "STOCK_NOT_READY",
    },
}
