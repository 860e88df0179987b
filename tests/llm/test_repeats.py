"""Tests for induced suffix sorting and substring deduplication."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftguard.llm.induced_sort import iter_suffix_array, store_text
from shiftguard.llm.repeats import remove_repeated_substrings
from shiftguard.llm.spill import BucketQueue, Workspace
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    sorted_rows,
)


def assert_matches_naive_suffix_sort(text, max_lcp, workspace):
    blocks = iter_suffix_array(
        store_text([np.frombuffer(text, np.uint8)], workspace), max_lcp, workspace
    )
    actual = [
        pair
        for positions, lcp in blocks
        for pair in zip(positions.tolist(), lcp.tolist())
    ]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    assert actual == list(
        zip(
            suffix_array,
            (
                len(os.path.commonprefix(pair))
                for pair in zip([b"", *prefixes], prefixes)
            ),
        )
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 255]), max_size=9), st.integers(1, 12)
        ),
        max_size=8,
    )
)
def test_suffix_array_matches_naive_sort_on_repetitive_bytes(runs):
    assert_matches_naive_suffix_sort(
        b"".join(bytes(pattern) * count for pattern, count in runs), 11, Workspace(256)
    )


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory_limit():
    text = (generate_text(1, 700) * 3).encode()
    workspace = Workspace(1024)
    assert_matches_naive_suffix_sort(text, 50, workspace)
    assert len(text) > 10 * workspace.memory_bytes and workspace.files_opened > 10


def test_bucket_queue_preserves_insertion_order_across_spills():
    queue = BucketQueue(Workspace(64))
    for start in range(0, 60, 6):
        queue.push(np.repeat([1, 2], 3), np.arange(start, start + 6))
    assert np.concatenate(list(queue.drain(2))).tolist() == [
        value for value in range(60) if value % 6 >= 3
    ]
    queue.close()


def brute_force_remove_repeats(rows, min_bytes):
    min_doc_id_by_window = {}
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            min_doc_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1) if doc_id is not None else ():
            if min_doc_id_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {
            "min_bytes": 21,
            "chunk_bytes": 9000,
            "shard_bytes": 12_000,
            "memory_bytes": 1 << 16,
        },
    ],
    ids=["defaults", "split homes and spills"],
)
def test_substring_deduplication_matches_brute_force(spark, options):
    long_text = generate_text(1, 1500)
    shared_line = generate_text(2, 14)
    short_text = generate_text(3, 40)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, {100, 900})),
        (5, long_text),
        (None, long_text),
        (6, None),
        (7, ""),
        (-2, short_text),
    ]
    rows += [
        (10, short_text[:49]),
        (11, short_text[:50]),
        (12, f"<{short_text[9:59]}{short_text[80:130]}>"),
    ]
    rows += [(13, "é" * 90), (14, "ũ" + "é" * 30)]
    rows += [
        (20, generate_text(4, 20) * 3),
        (21, "x" * 30),
        (22, "x" * 30),
        (23, "x" * 60),
        (5, short_text[100:] + " same id"),
    ]
    rows += [
        (1000 - i, f"{generate_text(i % 7, 3)} {shared_line} {i % 3}")
        for i in range(500)
    ]
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ) == sorted_rows(brute_force_remove_repeats(rows, options["min_bytes"]))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no window"]
)
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert [
        row.removed
        for row in remove_repeated_substrings(make_documents_df(spark, rows)).collect()
    ] == [[]] * len(rows)
