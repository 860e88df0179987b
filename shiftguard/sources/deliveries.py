"""Ingest delivered CSV files as a table of raw lines: ``file_name``, ``line_no`` and ``line_text``.

Every file has its own header at line 0. Spark's CSV reader applies one column order to all files,
so lines are split here and their fields are mapped to columns using each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    transform,
    when,
)

from shiftguard.functions.numeric import finite, total
from shiftguard.functions.text import (
    split_csv_line,
    parse_date,
    parse_decimal,
    whole_number,
)
from shiftguard.operators.joins import lookup_join
from shiftguard.operators.ordering import with_positions
from shiftguard.operators.validation import check_column_names
from shiftguard.runtime import materialize
from shiftguard.schema import RULES, SHIPMENT_COLUMNS, ColumnRule
from shiftguard.sources.location import Location

TYPED_SCHEMA = ", ".join(
    f"{name} {'date' if rule.is_date else rule.dtype}" for name, rule in RULES.items()
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(source: Location) -> DataFrame:
    """Read a text file or directory as lines, numbered per file. Large files are read in parallel."""
    lines = source.spark.read.text(source.require("CSV input").path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered_df = with_positions(
        materialize(lines), ["file_name"], ["block", "read_order"]
    )
    return materialize(
        numbered_df.select("file_name", col("position").alias("line_no"), "line_text")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") == 0).select(
        "file_name", split_csv_line(col("line_text")).alias("names")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") > 0) & (col("line_text") != ""))


def validate_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing, forbidden and suspected protected columns, and whether it can be loaded."""
    violations = check_column_names(col("names"))
    files_df = _parse_headers(lines).join(
        _filter_data_lines(lines).groupBy("file_name").count(), "file_name", "left"
    )
    report_df = files_df.select(
        "file_name",
        *(column.alias(name) for name, column in violations.items()),
        coalesce("count", lit(0)).alias("n_data_lines"),
    )
    return report_df.withColumn(
        "ok", (total(map(size, violations)) == 0) & (col("n_data_lines") > 0)
    )


def _parse_field(rule: ColumnRule, raw_value: Column) -> Column:
    if rule.is_date:
        return parse_date(raw_value)
    return parse_decimal(raw_value) if rule.bounds else nullif(raw_value, lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the 19 typed shipment columns. Unparseable values become null.

    A line is ``malformed`` if its field count differs from its header's. Its shipment columns are then
    all null. ``line_text`` is retained only for malformed lines.
    """
    field_indices = transform(
        lit(list(SHIPMENT_COLUMNS)), lambda name: array_position("names", name) - 1
    )
    headers_df = _parse_headers(lines).select(
        "file_name",
        size("names").alias("width"),
        field_indices.cast("array<int>").alias("positions"),
    )
    split_df = (
        lookup_join(_filter_data_lines(lines), materialize(headers_df), ["file_name"])
        .withColumn("fields", split_csv_line(col("line_text")))
        .withColumn("malformed", size("fields") != col("width"))
    )
    raw_values = [
        expr(f"IF(malformed, NULL, get(fields, positions[{index}]))")
        for index in range(len(RULES))
    ]
    parsed_df = split_df.select(
        "file_name",
        "line_no",
        "malformed",
        *(
            _parse_field(rule, raw_value).alias(rule.name)
            for rule, raw_value in zip(RULES.values(), raw_values)
        ),
        when(col("malformed"), col("line_text")).alias("line_text"),
    )
    converters = {"int": whole_number, "double": finite}
    return parsed_df.withColumns(
        {
            name: converters[rule.dtype](name)
            for name, rule in RULES.items()
            if rule.dtype in converters
        }
    )


def export_csv(shipments: DataFrame, target: Location) -> None:
    """Write shipments as CSV files with a header, in a format that round-trips through :func:`read_exported_csv`."""
    target.export(
        shipments.select(*SHIPMENT_COLUMNS).write.format("csv").options(**_CSV_OPTIONS)
    )


def read_exported_csv(source: Location) -> DataFrame:
    """Read CSV files with exactly the 19 shipment columns in schema order, failing on any mismatch."""
    reader = source.spark.read.schema(TYPED_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(
        source.published("CSV export").path, enforceSchema=False, mode="FAILFAST"
    )
