"""Tests for the query entry points on the supplied tables, using reference SQL or held-out accuracy."""

import hashlib
import zlib

import duckdb
import pytest

from shiftguard.llm import queries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
    ],
    ids=["exact copies", "near copies"],
)
def test_duplicate_groups_match_reference_sql(
    spark, tables, database, query, statement
):
    assert_same_rows(query(spark, tables), database.sql(statement).to_arrow_table())


def test_language_accuracy_on_held_out_rows(spark, tables, database):
    labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = queries.document_languages(spark, tables).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_quality_accuracy_on_held_out_rows(spark, tables, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    held_out = [
        row
        for row in queries.document_quality(spark, tables).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert len(held_out) > 50 and sum(
        row.predicted == labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_secret_counts_and_digests(spark, tables, database):
    hex_counts = database.sql(
        "SELECT doc_id, len(regexp_extract_all(text, '[0-9a-f]{32,}')) FROM documents"
    )
    expected_counts = dict(hex_counts.fetchall())
    rows = queries.document_secrets(spark, tables).collect()
    assert {row.doc_id: row.n_hex for row in rows} == expected_counts and any(
        expected_counts.values()
    )
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ]
        assert len(base_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_token_round_trip_is_lossless(spark, tables, database):
    decoded_df = queries.token_round_trip(spark, tables).select(
        "doc_id", "decoded_sha256"
    )
    expected_digests = database.sql(
        "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
    )
    assert_same_rows(decoded_df, expected_digests.to_arrow_table())
