"""Tests for CSV delivery ingestion. The malformed lines are synthetic test data."""

import csv
import datetime

import pandas as pd
import pytest

from shiftguard.errors import MissingInputError
from shiftguard.plans.dataset import ingest_csv
from shiftguard.queries.dataset import dataset_csv_ingest
from shiftguard.runtime import create_local_df
from shiftguard.schema import RULES, SHIPMENT_COLUMNS, TABLE_SCHEMAS
from shiftguard.sources import deliveries
from shiftguard.sources.location import Location
from tests.compare import assert_same_rows


def make_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["shipment_csv"])


def test_parse_lines_maps_fields_by_header_and_casts_types(spark):
    long_text = 'a,"' * 20_000
    expected = {
        '7.0,"a,""b""",x, 1.25e3 ,2024-02-29': (
            False,
            7,
            'a,"b"',
            1250.0,
            datetime.date(2024, 2, 29),
        ),
        '7.5, padded ,x,"12,5",2025-02-29': (False, None, " padded ", None, None),
        '3000000000,"",x,inf,2025-1-01': (False, None, None, None, None),
        "1e1,back\\slash,x,1e999,0000-01-01": (False, 10, "back\\slash", None, None),
        "0x1,NULL,,1d, 2025-01-01": (False, None, "NULL", None, None),
        ',"'
        + long_text.replace('"', '""')
        + '",,-.5,': (False, None, long_text, -0.5, None),
        "1,short": (True, None, None, None, None),
        "1,long,x,2,2025-01-01,": (True, None, None, None, None),
    }
    header = (
        'submission_hour,"shipment_id",Transport_Mode,declared_value_eur,event_date'
    )
    parsed_df = deliveries.parse_lines(
        make_lines_df(spark, odd=[header, "", *expected])
    ).orderBy("line_no")
    columns = (
        "malformed",
        "submission_hour",
        "shipment_id",
        "declared_value_eur",
        "event_date",
    )
    assert parsed_df.select(*columns).collect() == list(expected.values())
    assert parsed_df.where("transport_mode IS NOT NULL").count() == 0


def parse_expected_value(rule, text):
    try:
        if rule.is_date:
            return datetime.date.fromisoformat(text) if len(text) == 10 else None
        if rule.bounds:
            number = float(text)
            return (
                number
                if abs(number) < 2**31
                and (rule.dtype == "double" or number.is_integer())
                else None
            )
    except ValueError:
        return None
    return text or None


def test_ingest_matches_csv_module_and_export_round_trips(spark, tables, output):
    expected = {}
    for name, lines in (
        pd.read_parquet(f"{tables}/shipment_csv.parquet")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (_, header), *data_lines = zip(lines.line_no, csv.reader(lines.line_text))
        for line_no, fields in (
            (line_no, fields) for line_no, fields in data_lines if fields
        ):
            record = dict(zip(header, fields)) if len(fields) == len(header) else {}
            values = (
                parse_expected_value(rule, record.get(rule.name, ""))
                for rule in RULES.values()
            )
            expected[name, line_no] = (not record, *values)

    for _ in range(2):
        result_df = dataset_csv_ingest(spark, tables, output=output.path)
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected
    n_malformed = sum(row[0] for row in expected.values())
    assert (output / "malformed_lines").read_table().dropna().count() == n_malformed > 0
    assert (output / "shipments").read_table().count() == len(expected) - n_malformed
    assert_same_rows(
        deliveries.read_exported_csv(output / "export"),
        (output / "shipments").read_table(),
    )


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, many_tasks
):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    (tmp_path / "delivery.csv").write_text("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines_df = deliveries.read_lines(Location(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
        enumerate(texts)
    )


def test_validate_headers_checks_column_names(spark):
    full_header = ",".join(reversed(SHIPMENT_COLUMNS))
    lines_df = make_lines_df(
        spark,
        good=[full_header, "x", ""],
        without_data=[full_header, ""],
        leaking=[
            full_header.replace("requires_review", "Requires_Review")
            + ",logit,Email,PackAGE,Trace",
            "x",
        ],
    )
    assert sorted(deliveries.validate_headers(lines_df).collect()) == [
        ("good", [], [], [], 1, True),
        ("leaking", ["requires_review"], ["logit"], ["age", "race"], 1, False),
        ("without_data", [], [], [], 0, False),
    ]


def test_missing_or_empty_input_raises(spark, output):
    with pytest.raises(MissingInputError):
        dataset_csv_ingest(spark, output.path)
    with pytest.raises(MissingInputError):
        ingest_csv(make_lines_df(spark), output)
