"""Tests for request validation, scoring and explanations. All bodies, including malformed ones, are synthetic."""

import json

import pandas as pd
import pytest

from shiftguard import schema
from shiftguard.operators.requests import validate_requests
from shiftguard.plans import serving
from shiftguard.queries.serving import request_validation
from shiftguard.runtime import create_local_df, materialize
from tests import brute_force
from tests.builders import to_spark_df, make_batch, make_shipments

VALID_RECORD = {
    schema.VALUE: 5200.5,
    schema.WEIGHT: 0.05,
    schema.MODE: "air",
    schema.ORIGIN: "Asia",
    schema.DESTINATION: "UK & Ireland",
    schema.COMMODITY: "other",
    schema.DISCREPANCIES: 2,
    schema.HOUR: 23,
    schema.EXPEDITED: 0,
}
OTHER_VALID_RECORD = VALID_RECORD | {
    schema.WEIGHT: 310,
    schema.MODE: "sea",
    schema.RARITY: 0.9,
    schema.HISTORY: None,
}


def single(**overrides):
    return json.dumps(VALID_RECORD | overrides)


def batch(*records, **extra_fields):
    return json.dumps({"shipments": records, **extra_fields})


def make_requests_df(spark, requests):
    rows = [
        (request_id, endpoint, body)
        for request_id, (endpoint, body, *_) in enumerate(requests)
    ]
    return materialize(
        create_local_df(spark, rows, "request_id bigint, endpoint string, body string")
    )


def test_validate_requests_returns_expected_verdicts(spark):
    def make_invalid_case(field, value):
        return "/predict", single(**{field: value}), "bad_record", 1, [field]

    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        "[]",
        single()[:-1],
        single() + " x",
        single() * 2,
        single() + "]",
    ]
    invalid_bodies += [
        f"[{single()}]",
        json.dumps(single()),
        single().replace('"', "'"),
        single(route_rarity=1e999),
    ]
    invalid_batch_bodies = [
        single(),
        batch(VALID_RECORD, note=1),
        batch(VALID_RECORD, 17),
        batch(VALID_RECORD, None),
        '{"shipments": {}}',
        "{}",
    ]
    cases = [
        ("/predict", single(), "accepted", 1, []),
        (
            "/explain",
            f" {single(transport_mode=' air' + chr(160), submission_hour='3.0')}\n",
            "accepted",
            1,
            [],
        ),
        ("/predict", single(route_rarity=None).ljust(1_048_576), "accepted", 1, []),
        ("/predict/batch", batch(*[VALID_RECORD] * 100), "accepted", 100, []),
        ("/Predict", None, "unknown_endpoint", None, []),
        ("/predict", "é" * 524_289, "too_large", None, []),
        *(("/predict", body, "bad_body", None, []) for body in invalid_bodies),
        *(
            ("/predict/batch", body, "bad_body", None, [])
            for body in invalid_batch_bodies
        ),
        ("/predict/batch", batch(), "batch_size", 0, []),
        ("/predict/batch", batch(*[{}] * 101), "batch_size", 101, []),
        ("/predict", "{}", "bad_record", 1, sorted(VALID_RECORD)),
        (
            "/predict/batch",
            batch(VALID_RECORD | {"z": 1}, VALID_RECORD | {"z": 1, "a": None}),
            "bad_record",
            2,
            ["a", "z"],
        ),
        *(make_invalid_case(schema.MODE, value) for value in ("Air", None, 1, ["air"])),
        *(
            make_invalid_case(schema.RARITY, value)
            for value in ("NaN", "", 1.0001, {"share": 0.5}, [0.5], False)
        ),
        make_invalid_case(schema.EXPEDITED, True),
        make_invalid_case(schema.DOCUMENTS, 2.5),
        make_invalid_case(schema.VALUE, "1e999"),
        make_invalid_case(schema.RATIO, 3.0),
    ]
    validated_df = validate_requests(make_requests_df(spark, cases)).select(
        "request_id", "verdict", "n_records", "bad_fields"
    )
    assert sorted(validated_df.collect()) == [
        (request_id, *case[2:]) for request_id, case in enumerate(cases)
    ]


def is_invalid_value(field, value):
    if field not in schema.RECORD_FIELDS:
        return True
    rule = schema.RULES[field]
    if value is None:
        return not rule.optional
    if rule.vocabulary:
        return not (isinstance(value, str) and value.strip() in rule.vocabulary)
    try:
        number = float(str(value))
    except ValueError:
        return True
    return (
        not rule.bounds[0] <= number <= rule.bounds[1]
        or rule.whole
        and not number.is_integer()
    )


def compute_expected_validation(endpoint, body):
    if endpoint not in ("/predict", "/explain", "/predict/batch"):
        return "unknown_endpoint", None, []
    if len((body or "").encode()) > 2**20:
        return "too_large", None, []
    try:
        records = [json.loads(body or "")]
    except ValueError:
        return "bad_body", None, []
    if endpoint == "/predict/batch" and isinstance(records[0], dict):
        records = records[0]["shipments"] if list(records[0]) == ["shipments"] else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "bad_body", None, []
    if not 1 <= len(records) <= 100:
        return "batch_size", len(records), []
    invalid_fields = {
        field
        for record in records
        for field in {*record, *schema.RECORD_FIELDS}
        if is_invalid_value(field, record.get(field))
    }
    return (
        "bad_record" if invalid_fields else "accepted",
        len(records),
        sorted(invalid_fields),
    )


def test_captured_request_validation_matches_python_reference(spark, tables):
    requests = pd.read_parquet(f"{tables}/score_requests.parquet").itertuples()
    expected = {
        request.request_id: compute_expected_validation(request.endpoint, request.body)
        for request in requests
    }
    assert sorted(request_validation(spark, tables).collect()) == [
        (key, *expected[key]) for key in sorted(expected)
    ]


def records_to_features(*records):
    pdf = pd.DataFrame(records).reindex(columns=schema.FEATURES)
    return pdf.assign(
        value_to_weight_ratio=pdf[schema.VALUE] / pdf[schema.WEIGHT].clip(lower=0.1)
    )


def test_scores_match_for_single_string_valued_and_batched_records(
    spark, champion, output
):
    low_value_record = VALID_RECORD | {schema.VALUE: 1.5}
    requests = [
        (
            "/predict",
            json.dumps(
                OTHER_VALID_RECORD | {schema.WEIGHT: "310", schema.MODE: " sea "}
            ),
        ),
        (
            "/predict/batch",
            batch(low_value_record, OTHER_VALID_RECORD, OTHER_VALID_RECORD),
        ),
        ("/predict/batch", batch(VALID_RECORD, {})),
        ("/explain", single()),
    ]
    requests_df = make_requests_df(spark, requests)
    rows = sorted(
        serving.score_requests(
            requests_df.union(requests_df), champion, output
        ).collect()
    )
    expected_scores = brute_force.linear_scores(
        records_to_features(
            OTHER_VALID_RECORD, low_value_record, OTHER_VALID_RECORD, OTHER_VALID_RECORD
        ),
        champion.model,
    )
    assert rows == [
        (
            *key,
            pytest.approx(score),
            champion.threshold,
            score >= champion.threshold,
            champion.model_version,
            False,
        )
        for key, score in zip([(0, 0), (1, 0), (1, 1), (1, 2)], expected_scores)
    ]
    rejected_df = (
        (output / "refused_requests")
        .read_table()
        .select("request_id", "verdict", "body")
    )
    assert rejected_df.collect() == [(2, "bad_record", requests[2][1])]


def test_explanations_rank_all_terms(spark, champion, output):
    requests = [
        ("/explain", json.dumps(OTHER_VALID_RECORD)),
        ("/explain", "{"),
        ("/predict", single()),
    ]
    explanations_pdf = (
        serving.explain_requests(make_requests_df(spark, requests), champion, output)
        .toPandas()
        .sort_values("place")
    )
    contributions = brute_force.contributions(
        records_to_features(OTHER_VALID_RECORD), champion.model
    ).iloc[0]
    assert len(explanations_pdf) == 16
    assert list(explanations_pdf["logit"]) == pytest.approx(
        [champion.model.intercept + contributions.sum()] * 16
    )
    for direction, sign in (("increasing", -1), ("decreasing", 1)):
        top_terms = (
            (sign * contributions).sort_index().sort_values(kind="stable").index[:8]
        )
        direction_pdf = explanations_pdf[explanations_pdf["direction"] == direction]
        assert list(direction_pdf["term"]) == list(top_terms)
        assert list(direction_pdf["contribution"]) == pytest.approx(
            list(contributions[top_terms])
        )
    assert (output / "explanations").read_table().first()[schema.WEIGHT] == 310
    assert (output / "refused_explanations").read_table().count() == 1


def test_rescoring_batch_overwrites_only_that_batch(spark, champion, output):
    shipments_pdf = make_shipments(10, seed=1)
    for batches in (
        [make_batch(shipments_pdf, "hub", 1), make_batch(shipments_pdf, "hub", 2)],
        [make_batch(shipments_pdf[:4], "hub", 2)],
    ):
        serving.score_batches(
            to_spark_df(spark, pd.concat(batches), "monitored_shipments"),
            champion,
            output,
        )
    assert dict(
        serving.batch_scores(output).read().groupBy("batch_no").count().collect()
    ) == {1: 10, 2: 4}
