"""Tests that results are unchanged when lost shuffle outputs are recomputed, e.g. after an executor failure."""

import pytest

from shiftguard.llm.decontamination import mark_contaminated
from shiftguard.llm.exact_copies import mark_exact_copies
from shiftguard.llm.near_copies import near_duplicate_components
from shiftguard.llm.repeats import remove_repeated_substrings
from shiftguard.runtime import create_local_df, materialize
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    sorted_rows,
)

ORIGINALS = [generate_text(seed, 150) for seed in range(8)]
ROWS = list(
    enumerate(
        [
            *ORIGINALS,
            *(replace_words(text, {70}) for text in ORIGINALS[:4]),
            *ORIGINALS[2:6],
            None,
        ]
    )
)


def overlaps_with_one_item(docs):
    benchmark_df = create_local_df(
        docs.sparkSession, [(0, ORIGINALS[2][:200])], "item_id long, text string"
    )
    return mark_contaminated(docs, benchmark_df)


OPERATORS = {
    "exact copies": mark_exact_copies,
    "near copies": lambda docs: near_duplicate_components(docs, chunk_bytes=2000),
    "repeats": lambda docs: remove_repeated_substrings(docs, chunk_bytes=2000),
    "benchmark overlaps": overlaps_with_one_item,
}


def drop_shuffle_outputs(df):
    """Execute ``df``, unregister every second map output of its shuffles, and return the number dropped."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keySet().mkString(" ").split()
        }

    existing_ids = get_shuffle_ids()
    df._jdf.queryExecution().toRdd().count()
    lost_outputs = [
        (shuffle_id, i)
        for shuffle_id in get_shuffle_ids() - existing_ids
        for i in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2)
    ]
    for shuffle_id, map_index in lost_outputs:
        tracker.unregisterMapOutput(
            shuffle_id, map_index, spark_env.blockManager().blockManagerId()
        )
    return len(lost_outputs)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_recomputation(
    spark, many_tasks, monkeypatch, name
):
    docs = materialize(make_documents_df(spark, ROWS))
    expected = OPERATORS[name](docs).collect()
    drop_counts = []
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: drop_counts.append(drop_shuffle_outputs(df))
        or original_checkpoint(df),
    )
    assert sorted_rows(materialize(OPERATORS[name](docs)).collect()) == sorted_rows(
        expected
    )
    assert sum(drop_counts) > 0
