"""Downloaded market reports: one text file per part, with a month table and fixed-width sections.

Reports come as rows of ``file_name``, ``fetched_at`` and the whole ``report_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.dates import parse_short_date, parse_short_month
from sparecast.functions.text import parse_decimal, parse_integer, strip, strip_to_null
from sparecast.operators.ordering import top_per_group
from sparecast.operators.profiling import value_counts

FIRST_LINE_PREFIX = "Part Number - "
AVERAGE_TITLE = "12 Mo. Avg."
END_USER = "End User"
NON_END_USER = "Non End User"

# Of a part's files, the one that sorts last by these columns is current.
RECENCY_COLUMNS = ("fetched_at", "file_name")

# The line that names the month table's columns; its rows follow.
MONTH_HEADER_LINE = 2


class FixedWidthField(NamedTuple):
    """Character positions of a fixed-width field, from 1 and inclusive; no ``last`` means to the line's end."""

    first: int
    last: int | None
    parse: Callable[[Column], Column] = lambda text: text

    def read(self, line: Column) -> Column:
        width = None if self.last is None else F.lit(self.last - self.first + 1)
        return self.parse(strip_to_null(F.substr(line, F.lit(self.first), width)))


def _parse_price(text: Column) -> Column:
    return parse_decimal(strip(F.substring_index(text, "/", 1)))


def _parse_unit(text: Column) -> Column:
    return F.upper(strip_to_null(F.get(F.split(text, "/", 2), 1)))


# Section titles and the layouts of their rows.
QUOTE_SECTION = {
    "QuoteHistory": {
        "quote_date": FixedWidthField(1, 14, parse_short_date),
        "description": FixedWidthField(15, 39),
        "quantity": FixedWidthField(40, 49, parse_integer),
        "condition_code": FixedWidthField(50, 59),
        "price": FixedWidthField(60, None, _parse_price),
        "unit": FixedWidthField(60, None, _parse_unit),
    }
}
REPAIR_SECTION = {
    "MROHistory": {
        "quote_date": FixedWidthField(1, 14, parse_short_date),
        "description": FixedWidthField(15, 39),
        "service_code": FixedWidthField(40, 54),
        "quote_price": FixedWidthField(55, 69, parse_decimal),
        "cost_plus": FixedWidthField(70, 79, parse_decimal),
        "tat_days": FixedWidthField(80, None, parse_integer),
    }
}
PRICE_SECTIONS = {
    "Published Prices": {
        "updated_on": FixedWidthField(1, 14, parse_short_date),
        "vendor": FixedWidthField(15, 39),
        "description": FixedWidthField(40, 64),
        "detail": FixedWidthField(65, 89),
        "condition_code": FixedWidthField(90, 99),
        "price": FixedWidthField(100, None, _parse_price),
        "unit": FixedWidthField(100, None, _parse_unit),
    },
    "Other Suggested Prices": {
        "updated_on": FixedWidthField(1, 14, parse_short_date),
        "vendor": FixedWidthField(15, 39),
        "description": FixedWidthField(40, 84),
        "detail": FixedWidthField(85, 129),
        "price": FixedWidthField(130, None, _parse_price),
        "unit": FixedWidthField(130, None, _parse_unit),
    },
}
PRICE_KINDS = {"Published Prices": "published", "Other Suggested Prices": "suggested"}


def with_part_number(reports: DataFrame) -> DataFrame:
    """Add the ``pn`` that the first line gives, or null. File names are not reliable."""
    first_line = F.substring_index("report_text", "\n", 1)
    rest = F.substr(first_line, F.lit(len(FIRST_LINE_PREFIX) + 1))
    return reports.withColumn(
        "pn", F.when(first_line.startswith(FIRST_LINE_PREFIX), strip_to_null(rest))
    )


def filter_rejected_reports(reports: DataFrame) -> DataFrame:
    """The files that name no part, such as empty downloads and error pages."""
    return with_part_number(reports).where(F.col("pn").isNull()).drop("pn")


def build_file_index(reports: DataFrame) -> DataFrame:
    """Every file with its ``pn``. Only the rejected files, which have none, keep their text."""
    return with_part_number(reports).withColumn(
        "report_text", F.when(F.col("pn").isNull(), F.col("report_text"))
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Each part's most recently fetched file, its text split into ``lines``; ties go to the greatest name."""
    readable = with_part_number(reports).where(F.col("pn").isNotNull())
    latest = top_per_group(
        readable, ["pn"], [F.desc(name) for name in RECENCY_COLUMNS], 1, "_rank"
    )
    return latest.withColumn("lines", F.split("report_text", "\n")).drop(
        "_rank", "report_text"
    )


def month_cells(current: DataFrame) -> DataFrame:
    """One row per cell of each report's month table, under the headings that tell equal labels apart."""
    labelled = _extract_month_table_rows(current).withColumn(
        "label", strip(F.substring_index("line", "\t", 1))
    )
    cells = labelled.select(
        "*", F.posexplode(F.split("line", "\t")).alias("column_no", "cell")
    )
    column = F.get("columns", "column_no")
    return cells.where(F.col("column_no") > 0).select(
        "pn",
        "line_no",
        "column_no",
        "heading",
        "subheading",
        "label",
        column["month"].alias("report_month"),
        F.coalesce(column["is_average"], F.lit(False)).alias("is_average"),
        parse_decimal(strip("cell")).alias("cell_value"),
    )


def quote_history(current: DataFrame) -> DataFrame:
    """The sales quotes that each report lists."""
    return _parse_sections(current, QUOTE_SECTION).drop("section")


def repair_history(current: DataFrame) -> DataFrame:
    """The repair and overhaul quotes that each report lists."""
    return _parse_sections(current, REPAIR_SECTION).drop("section")


def price_lists(current: DataFrame) -> DataFrame:
    """The published and suggested prices of each report, told apart by ``kind``."""
    prices = _parse_sections(current, PRICE_SECTIONS)
    return prices.replace(PRICE_KINDS, subset="section").withColumnRenamed(
        "section", "kind"
    )


def build_file_audit(
    index: DataFrame, current: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Per file of the index: whether it is current, superseded or rejected, and its rows in each named table."""
    yields = current.select("pn", "file_name", F.lit(True).alias("is_current"))
    for name, table in tables.items():
        yields = yields.join(value_counts(table, ["pn"], name), "pn", "left")
    status = (
        F.when(F.col("pn").isNull(), "rejected")
        .when(F.col("is_current"), "current")
        .otherwise("superseded")
    )
    files = index.join(yields.drop("pn"), "file_name", "left")
    return files.select("file_name", "pn", status.alias("status"), *tables).fillna(
        0, subset=list(tables)
    )


def _split_report_lines(current: DataFrame) -> DataFrame:
    """Each report as an array of ``lines``, and of the same lines ``stripped``."""
    return current.select(
        "pn", "lines", F.transform("lines", lambda line: strip(line)).alias("stripped")
    )


def _explode_lines_after_header(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per line from below each ``header_line`` to the next blank line or the end of the file."""
    first = F.col("header_line") + 1
    length = F.size("lines")
    blank = F.array_position(
        F.array_append(F.slice("stripped", first, length), ""), ""
    ).cast("int")
    # Exploding a named column instead would add a filter that repeats all the work above.
    body = F.posexplode(F.slice("lines", first, blank - 1)).alias("offset", "line")
    return blocks.select("*", body).select(
        "pn", (first + F.col("offset")).alias("line_no"), *keep, "line"
    )


def _extract_month_table_rows(current: DataFrame) -> DataFrame:
    """The month table's lines with cells, each with its headings and with what the table's ``columns`` mean."""

    def meaning(text: Column) -> Column:
        title = strip(text)
        return F.struct(
            parse_short_month(title).alias("month"),
            (title == AVERAGE_TITLE).alias("is_average"),
        )

    columns = F.transform(F.split(F.get("lines", MONTH_HEADER_LINE - 1), "\t"), meaning)
    tables = _split_report_lines(current).withColumns(
        {"header_line": F.lit(MONTH_HEADER_LINE), "columns": columns}
    )

    has_cells = F.col("line").contains("\t")
    title = F.col("title")
    nearest = F.col("nearest")
    # A window holds the table lines of one file.
    so_far = (
        Window.partitionBy("pn")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_force = {
        "heading": F.last(
            F.when(~title.isin(END_USER, NON_END_USER), title), ignorenulls=True
        ).over(so_far),
        "nearest": F.last(title, ignorenulls=True).over(so_far),
    }
    return (
        _explode_lines_after_header(tables, ["columns"])
        .withColumn("title", F.when(~has_cells, strip("line")))
        .withColumns(in_force)
        .where(has_cells)
        .withColumn("subheading", F.when(nearest.isin(END_USER, NON_END_USER), nearest))
    )


def _parse_sections(
    current: DataFrame, layouts: Mapping[str, Mapping[str, FixedWidthField]]
) -> DataFrame:
    """The rows of the titled sections. A field that cannot be read is null; its row stays.

    A section runs to the next blank line, so a title before that is one of its lines and opens no other.
    """
    numbered = F.transform(
        "stripped",
        lambda text, place: F.struct(
            text.alias("section"), (place + 2).alias("header_line")
        ),
    )
    marks = F.filter(
        numbered,
        lambda mark: mark["section"].isin(
            "", *QUOTE_SECTION, *REPAIR_SECTION, *PRICE_SECTIONS
        ),
    )

    def opens_section(mark: Column, place: Column) -> Column:
        none_open = F.coalesce(F.get("marks", place - 1)["section"], F.lit("")) == ""
        return (
            none_open
            & mark["section"].isin(*layouts)
            & (F.try_element_at("stripped", mark["header_line"]) != "")
        )

    starts = (
        _split_report_lines(current)
        .withColumn("marks", marks)
        .select("*", F.inline(F.filter("marks", opens_section)))
    )
    rows = _explode_lines_after_header(starts, ["section"])
    line, section = F.col("line"), F.col("section")

    def value(name: str) -> Column:
        fields = {
            title: layout[name] for title, layout in layouts.items() if name in layout
        }
        return F.coalesce(
            *(
                F.when(section == title, field.read(line))
                for title, field in fields.items()
            )
        ).alias(name)

    names = dict.fromkeys(name for layout in layouts.values() for name in layout)
    return rows.select("pn", "line_no", "section", *map(value, names))
