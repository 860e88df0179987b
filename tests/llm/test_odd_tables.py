"""Tests for the entry points on edge-case and empty tables. All texts and credentials are synthetic."""

import base64
import hashlib
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from shiftguard.llm import queries
from shiftguard.llm.__main__ import COMMANDS
from shiftguard.llm.pretokens import SPLIT_PATTERN
from shiftguard.llm.vocabularies import vocabulary_path
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text
from tests.llm.test_repeats import brute_force_remove_repeats

SHARED_TEXT = generate_text(1, 60)
TEXT_WITH_SECRETS = (
    f"é Api_Key: '{'ab12' * 10}' AKIA{'Z9' * 8} token=short passwd = hunter2hunter2"
)
TEXTS = [
    None,
    "",
    " \n",
    SHARED_TEXT,
    SHARED_TEXT,
    f"語🙂 {SHARED_TEXT} <|endoftext|>",
    generate_text(2, 30_000),
    TEXT_WITH_SECRETS,
    TEXT_WITH_SECRETS,
]
ROWS = list(enumerate(TEXTS))


def write_tables(spark, data_dir, rows):
    tables = {
        "documents": make_documents_df(spark, rows).selectExpr(
            "*", "string(NULL) AS lang", "string(NULL) AS source"
        ),
        "labels": create_local_df(spark, [], "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark,
            [(0, SHARED_TEXT), (None, SHARED_TEXT[40:]), (2, None)],
            "item_id long, text string",
        ),
        "embeddings": create_local_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), ROWS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def assert_result_per_text(result_df, expected_fn):
    assert sorted(result_df.collect()) == [
        (doc_id, *expected_fn(text or "")) for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("query", COMMANDS)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_repeated_passages(spark, odd):
    reference = brute_force_remove_repeats(ROWS, 50)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in reference
    ]
    assert sorted(queries.repeated_passages(spark, odd).collect()) == expected


def test_benchmark_contamination(spark, odd):
    marked_df = queries.benchmark_contamination(spark, odd)
    assert_result_per_text(
        marked_df, lambda text: (SHARED_TEXT in text, 2 * (SHARED_TEXT in text))
    )


def test_token_counts(spark, odd):
    reference_tokenizer = Tokenizer.from_file(
        vocabulary_path(queries.COUNTING_VOCABULARY)
    )

    def count_tokens(text):
        n_tokens = len(reference_tokenizer.encode(text, add_special_tokens=False))
        return len(text.encode()), n_tokens, n_tokens > 1024

    assert_result_per_text(queries.document_token_counts(spark, odd), count_tokens)


def test_token_ids(spark, odd):
    lines = Path(vocabulary_path(queries.ENCODING_VOCABULARY)).read_text().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    reference_tokenizer = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def summarize_encoding(text):
        token_ids = reference_tokenizer.encode_ordinary(text)
        return len(token_ids), sha256(np.array(token_ids, "<u4")), sha256(text.encode())

    assert_result_per_text(queries.token_round_trip(spark, odd), summarize_encoding)
    stale_df = queries.read_corpus_table(spark, odd).selectExpr(
        "*", "0 token_ids", "0 n_tokens", "0 decodes_back"
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, stale_df, odd).select(
        "doc_id", "token_ids", "n_tokens", "decodes_back"
    )
    assert_result_per_text(
        encoded_df,
        lambda text: (
            reference_tokenizer.encode_ordinary(text),
            summarize_encoding(text)[0],
            True,
        ),
    )


def test_secret_detection(spark, odd):
    def scan_secrets(text):
        assignments = re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            text,
        )
        spans_by_kind = {
            "assign": [match.span() for match in assignments if len(match[1]) >= 8],
            "access": [
                match.span() for match in re.finditer("AKIA[A-Z0-9]{12,}", text)
            ],
            "hex": [match.span() for match in re.finditer("[0-9a-f]{32,}", text)],
        }
        findings = sorted(
            ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
            key=lambda span: span[1],
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        return (
            *map(len, spans_by_kind.values()),
            sha256(serialized.encode()),
            serialized,
            0,
        )

    assert_result_per_text(queries.document_secrets(spark, odd), scan_secrets)


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    row = queries.document_secrets(
        spark, write_tables(spark, tmp_path, [(1, "🙂 Token = " + "0" * 32)])
    ).first()
    assert (row.spans, row.base_sha256) == (
        "assign:2:42,hex:10:42",
        sha256(b"assign:2:42,hex:10:42"),
    )
