"""Tests for exact deduplication using radix partitioning."""

from shiftguard.llm.exact_copies import drop_exact_duplicates, mark_exact_copies
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    sorted_rows,
)

LONG_TEXT = generate_text(1, 30_000)


def test_duplicate_groups_match_full_text_comparison(spark):
    # Texts that end just before, exactly on and just after the boundaries of the first two radix digits.
    boundary_texts = ["a" * size for size in (255, 256, 257, 4351, 4352, 4353)]
    texts = [
        None,
        "",
        " ",
        "é",
        "é",
        "x\0",
        "x",
        LONG_TEXT,
        LONG_TEXT[:-1] + "!",
        *boundary_texts,
    ]
    rows = [
        *enumerate(texts * 2),
        *((100 + i, "hot") for i in range(40)),
        (139, "hot"),
        (-5, "alone"),
    ]
    rows += [(None, "x"), (None, "nameless"), (0, "another text under a used id")]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                text,
                "extra",
                canonical_id,
                len(group_ids),
                doc_id == canonical_id,
            )
        )
    marked_df = mark_exact_copies(
        make_documents_df(spark, rows), ["doc_id", "text", "bucket", "kept"]
    )
    assert sorted_rows(marked_df.collect()) == sorted_rows(expected)


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs = make_documents_df(
        spark,
        [(1, "a"), (2, "a"), (2, "a"), (3, ""), (4, None), (None, "b"), (None, "b")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    extras = ("extra",) * len(CONFLICTING_COLUMNS)
    assert sorted_rows(deduped_df.collect()) == [
        (2, "a", *extras),
        (4, None, *extras),
        (None, "b", *extras),
    ]
