"""Exceptions that fail a job before it publishes invalid data."""


class SchemaError(ValueError):
    """An input is missing a declared column, or the column's type is incompatible with the declared type."""


class DataCheckError(ValueError):
    """A table fails a data quality check that downstream stages rely on."""
