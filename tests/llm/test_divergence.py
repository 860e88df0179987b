"""Tests for the source divergence audit against dense Python and SQL reference implementations."""

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shiftguard.llm import divergence, queries, term_counts
from shiftguard.llm.term_counts import collapse_duplicates
from shiftguard.runtime import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, sorted_rows

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def brute_force_divergence_audit(rows, min_documents, top_terms):
    rows = [[value or "" for value in row] for row in rows]
    for lang in {row[0] for row in rows}:
        docs = [
            (row[1], re.findall(rb"[a-z\x80-\xff]+", row[2].encode().lower()))
            for row in rows
            if row[0] == lang
        ]
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        sources = {source for source, _ in docs}
        term_freq = {
            name: Counter(
                term for source, terms in docs if source == name for term in terms
            )
            for name in sources
        }

        def compute_shares(counts, vocab=vocab):
            total = sum(counts[term] + 1 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

        baseline, source_shares = compute_shares(sum(term_freq.values(), Counter())), {
            name: compute_shares(term_freq[name]) for name in sources
        }
        for source, p in source_shares.items():
            other_shares = {
                other.encode(): q
                for other, q in source_shares.items()
                if other != source
            }
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in other_shares.items()
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocab
                if term_freq[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                for rank, (neg_score, item) in enumerate(
                    sorted((-v, item) for item, v in scores.items())[:limit], 1
                ):
                    yield lang, source, part, item.decode(), -neg_score, rank


@pytest.mark.parametrize("block_rows", [50, 1 << 18])
def test_audit_matches_brute_force_on_edge_cases(spark, many_tasks, block_rows):
    rows = [
        (("en", "de", None)[seed % 3], f"s{seed % 7}", generate_text(seed % 40, 30))
        for seed in range(120)
    ]
    rows += [("en", "hot", "Buy NOW, buy_now 4u")] * 300 + [
        ("en", "s1", "Buy NOW, buy_now 4u")
    ] * 2
    rows += [("en", None, None), ("en", "", ""), ("en", "digits", "12 34")]
    rows += [("", "s0", "Éa éa ÉA 😀 ｚ x[y`z{")] * 3
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "twice twice"),
        ("rare", "b", "twice"),
        *[("solo", "a", "w")] * 3,
    ]
    rows += [("en", "long", "filler " * 800_000 + "buy")]
    audit_df = divergence.audit_sources(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA),
        top_terms=5,
        block_rows=block_rows,
    )
    assert sorted_rows(audit_df.collect()) == sorted_rows(
        brute_force_divergence_audit(rows, 3, 5)
    )


def test_source_pairs_per_task_are_bounded(spark, monkeypatch):
    rows = [("en", f"site{seed}", generate_text(seed % 25, 12)) for seed in range(60)]
    original_block_sums = divergence._block_sums

    def bounded_block_sums(shares, groups):
        sums = original_block_sums(shares, groups)
        if len(sums) > 600:
            raise MemoryError(f"{len(sums)} pairs in one task")
        return sums

    monkeypatch.setattr(divergence, "_block_sums", bounded_block_sums)
    audit_df = divergence.audit_sources(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA), top_terms=2, block_rows=600
    )
    assert sorted_rows(audit_df.collect()) == sorted_rows(
        brute_force_divergence_audit(rows, 3, 2)
    )


def test_term_count_batches_are_bounded_for_long_text_in_many_sources(monkeypatch):
    texts = [generate_text(1, 900), "", generate_text(2, 40)]
    copies = [{"source": f"site{n}", "n": n} for n in range(1, 31)]
    batch = pa.record_batch(
        {"lang": ["en"] * 3, "text": texts, "copies": [copies, copies, copies[:2]]}
    )
    monkeypatch.setattr(term_counts, "_MAX_HELD_ROWS", 500)
    tables = list(term_counts._count_block(batch))
    actual = Counter()
    expected = Counter()
    for row in pa.concat_tables(tables).to_pylist():
        actual[row["source"], row["term"].decode()] += row["n"]
    for row in batch.to_pylist():
        for copy in row["copies"]:
            expected.update(
                [(copy["source"], term) for term in row["text"].split()] * copy["n"]
            )
    assert actual == expected and max(map(len, tables)) < 500 + len(copies)


def test_empty_input_returns_no_rows(spark):
    audit_df = divergence.audit_sources(make_documents_df(spark, [], DOCUMENTS_SCHEMA))
    assert (
        audit_df.columns == ["lang", "source", "part", "item", "value", "rank"]
        and audit_df.isEmpty()
    )


def test_collapses_duplicate_texts_per_language(spark):
    rows = [("en", "a", "same")] * 1000 + [
        ("en", "b", "same"),
        ("de", "a", "same"),
        ("en", "a", "Same"),
    ]
    collapsed = collapse_duplicates(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert {(row.lang, row.text): dict(row.copies) for row in collapsed} == {
        ("en", "same"): {"a": 1000, "b": 1},
        ("de", "same"): {"a": 1},
        ("en", "Same"): {"a": 1},
    }


def test_sparse_sums_are_exact_at_maximum_divergence():
    shares = np.array([10**9, 10**9, 7])
    floors = np.array([1, 1, 5])
    dense = [[10**9, 1], [1, 10**9], [7, 5]]
    sums = divergence.iter_pairwise_divergences(
        np.array([0, 1, 0]), np.array([0, 1, 2]), shares, floors
    )
    expected = [
        [sum((p - q) ** 2 // q for p, q in zip(left, right)) for right in dense]
        for left in dense
    ]
    assert [row.tolist() for row in sums] == expected


def test_shares_are_exact_for_trillions_of_tokens(spark):
    count, total = 3 * 10**12 - 2, 3 * 10**13
    share_df = create_local_df(spark, [(count, total)], "n long, total long").select(
        divergence._smoothed_share("n", "total")
    )
    assert share_df.first()[0] == 1 + 10**9 * (count + 1) // total


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_rows(queries.source_divergence(spark, data_dir), expected)
