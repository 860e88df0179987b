"""Tests for storage locations, commit logs, fingerprints and the shared directory."""

import math
from types import SimpleNamespace

import pytest

from shiftguard.errors import (
    FrozenOutputError,
    InvalidDataError,
    MissingInputError,
    ShiftguardError,
)
from shiftguard.operators.fingerprint import fingerprint
from shiftguard.runtime import collect_bounded, create_local_df, get_shared_dir
from shiftguard.sources.commit_log import CommitLog, KeyedTable
from shiftguard.sources.location import Location

KEY_VALUE_SCHEMA = "key string, value int"


def test_json_round_trips_and_raises_on_missing_or_truncated_file(output, tmp_path):
    with pytest.raises(MissingInputError, match="No document"):
        (output / "notes.json").read_json()
    (output / "notes.json").write_json({"text": "fähre", "share": 0.1})
    assert (output / "notes.json").read_json() == {"text": "fähre", "share": 0.1}

    # Write truncated JSON to simulate an interrupted writer.
    (tmp_path / "output" / "cut.json").write_text('{"text": ')
    with pytest.raises(MissingInputError, match="incomplete"):
        (output / "cut.json").read_json()


def test_require_unfrozen_raises_on_frozen_output(output):
    output.require_unfrozen()
    output.freeze("published")
    with pytest.raises(FrozenOutputError):
        output.require_unfrozen()


def test_upsert_keeps_latest_row_per_key_across_snapshots_and_replays(spark, output):
    table = KeyedTable(output, KEY_VALUE_SCHEMA, ["key"], snapshot_interval=2)
    assert table.read().count() == 0
    table.upsert(create_local_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    table.upsert_changed(
        create_local_df(spark, [("a", None), ("b", 1)], KEY_VALUE_SCHEMA)
    )
    table.upsert(create_local_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), commit=1)
    assert dict(table.read().collect()) == {"a": None, "b": 1}
    table.upsert(create_local_df(spark, [("c", 2)], KEY_VALUE_SCHEMA))
    table.upsert(create_local_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert dict(table.read().collect()) == {"a": None, "b": 3, "c": 2}
    assert dict(
        CommitLog(output, KEY_VALUE_SCHEMA)
        .history()
        .groupBy("commit")
        .count()
        .collect()
    ) == {0: 2, 1: 1, 2: 3, 3: 1}


def test_incomplete_commit_is_not_visible_to_readers(spark, output):
    log = CommitLog(output, KEY_VALUE_SCHEMA)
    log.append(create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(KeyboardInterrupt), output.commit() as commit_dir:
        create_local_df(spark, [("half-written", 0)], KEY_VALUE_SCHEMA).write.parquet(
            commit_dir.path
        )
        raise KeyboardInterrupt
    assert dict(output.read_table().collect()) == {"a": 1}
    log.append(create_local_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert (dict(log.read().collect()), log.commits()) == ({"a": 1, "b": 2}, [0, 1])


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_overwrite_exposes_only_new_rows_and_archives_old_files(
    spark, output, partition_by
):
    original_df = output.write_table(
        create_local_df(spark, [("a", 1), ("b", 2), ("c", 3)], KEY_VALUE_SCHEMA),
        partition_by,
    )
    (output / "_notes.json").write_json({})
    output.write_table(original_df.filter("value > 1"), partition_by)
    parquet_df = spark.read.parquet(output.path)
    assert set(parquet_df.columns) == {"key", "value"}
    assert sorted(parquet_df.select("key", "value").collect()) == [("b", 2), ("c", 3)]
    archived_paths = [
        (output / "_superseded" / name).path
        for name in (output / "_superseded").children()
    ]
    assert spark.read.parquet(*archived_paths, recursiveFileLookup=True).count() == 3
    assert (output / "_notes.json").exists()


def test_externally_written_data_is_not_overwritten(spark, output):
    spark.range(3).write.parquet(output.path)
    with pytest.raises(FrozenOutputError, match="other data"):
        output.write_table(spark.range(1))
    assert output.read_table().count() == 3


def test_read_fails_after_interrupted_overwrite_until_table_is_rewritten(
    spark, output, monkeypatch
):
    move_files = Location._hand_over

    def interrupted_move(source, names, target_dir):
        move_files(source, names[:1], target_dir)
        raise KeyboardInterrupt

    output.write_table(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "_hand_over", interrupted_move)
        output.write_table(spark.range(4))
    with pytest.raises(MissingInputError, match="incomplete"):
        output.read_table()
    assert (
        output.write_table(spark.range(5)).count() == output.read_table().count() == 5
    )


def test_fingerprint_depends_only_on_content(spark):
    first, second = (1.0, None, "x"), (2.0, 3.0, None)
    groups = {
        "base": [first, second],
        "reordered": [second, first],
        "nan for null": [(1.0, math.nan, "x"), second],
        "moved": [(None, 1.0, "x"), second],
        "empty text for null": [first, (2.0, 3.0, "")],
        "first twice more": [first, second, first, first],
        "second twice more": [first, second, second, second],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = create_local_df(spark, rows, "name string, a double, b double, c string")
    digests = dict(df.groupBy("name").agg(fingerprint(df, ["a", "b", "c"])).collect())
    assert digests["base"] == digests["reordered"] == digests["nan for null"]
    assert len(set(digests.values())) == 5


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(InvalidDataError, match="at most 2"):
        collect_bounded(spark.range(3), 2, "rows")


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShiftguardError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
