"""Validate the JSON bodies of scoring requests against the record rules and parse them into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    lit,
    map_keys,
    octet_length,
    posexplode,
    rint,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from shiftguard.functions.features import with_model_inputs
from shiftguard.functions.rules import satisfies_rule, matching_condition_names
from shiftguard.functions.text import parse_decimal, parse_json_strict, strip
from shiftguard.operators.reshape import record
from shiftguard.schema import RECORD_FIELDS, RULES

PREDICT_ENDPOINT = "/predict"
PREDICT_BATCH_ENDPOINT = "/predict/batch"
EXPLAIN_ENDPOINT = "/explain"
ACCEPTED = "accepted"

MAX_BODY_BYTES = 1_048_576
MAX_RECORDS = 100


def _extract_raw_records(body: Column) -> Column:
    """Extract a parsed body's records as string maps, or null if it does not match the endpoint's schema."""
    envelope = body.try_cast("map<string, variant>")
    batch_records = when(
        size(envelope) == 1,
        envelope["shipments"].try_cast("array<map<string, string>>"),
    )
    return when(col("endpoint") == PREDICT_BATCH_ENDPOINT, batch_records).otherwise(
        array(body.try_cast("map<string, string>"))
    )


def _parse_record(fields: Column) -> Column:
    """Parse a record into typed values. A value of the wrong JSON type fails validation in its string form."""
    return record(
        **{
            name: (parse_decimal if RULES[name].bounds else strip)(fields[name])
            for name in RECORD_FIELDS
        }
    )


def _find_invalid_fields(fields: Column, values: Column) -> Column:
    violations = {}
    for name in RECORD_FIELDS:
        rule, value = RULES[name], values[name]
        is_valid = (
            satisfies_rule(rule, value) & (value == rint(value))
            if rule.whole
            else satisfies_rule(rule, value)
        )
        is_invalid = ~is_valid.eqNullSafe(True)
        violations[name] = (
            is_invalid & fields[name].isNotNull() if rule.optional else is_invalid
        )
    return concat(
        matching_condition_names(violations),
        array_except(map_keys(fields), lit(list(RECORD_FIELDS))),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return its ``verdict``, ``n_records``, ``bad_fields`` and typed ``records``.

    A request is rejected if any of its records is invalid. Only rejected requests retain their ``body``.
    """
    precheck_error = when(
        ~col("endpoint").isin(
            PREDICT_ENDPOINT, PREDICT_BATCH_ENDPOINT, EXPLAIN_ENDPOINT
        ),
        "unknown_endpoint",
    ).when(octet_length("body") > MAX_BODY_BYTES, "too_large")
    raw_records = col("objects")
    n_records = array_size("objects")
    bad_fields = col("bad_fields")
    invalid_field_names = sort_array(
        array_distinct(flatten(zip_with(raw_records, "records", _find_invalid_fields)))
    )
    verdict = (
        precheck_error.when(raw_records.isNull(), "bad_body")
        .when(~n_records.between(1, MAX_RECORDS), "batch_size")
        .when(size(bad_fields) > 0, "bad_record")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("verdict") == ACCEPTED
    return (
        requests.withColumn(
            "parsed", when(precheck_error.isNull(), parse_json_strict(col("body")))
        )
        .withColumn("objects", _extract_raw_records(col("parsed")))
        .withColumn(
            "objects",
            when(forall(raw_records, lambda fields: fields.isNotNull()), raw_records),
        )
        .withColumn(
            "records",
            when(n_records <= MAX_RECORDS, transform(raw_records, _parse_record)),
        )
        .withColumn("bad_fields", coalesce(invalid_field_names, array()))
        .withColumn("verdict", verdict)
        .select(
            "request_id",
            "endpoint",
            "verdict",
            n_records.alias("n_records"),
            "bad_fields",
            when(is_accepted, col("records")).alias("records"),
            when(~is_accepted, col("body")).alias("body"),
        )
    )


def refused_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests rejected by :func:`validate_requests`, with the details a client needs to fix them."""
    return validated_df.filter(col("verdict") != ACCEPTED).select(
        "request_id", "endpoint", "verdict", "bad_fields", "body"
    )


def explode_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode the requests accepted by :func:`validate_requests` into one row of model inputs per record."""
    exploded_df = validated_df.select(
        "request_id", posexplode("records").alias("record_no", "record")
    )
    return with_model_inputs(exploded_df.select("request_id", "record_no", "record.*"))
