"""Helpers for comparing tables regardless of row order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _normalize_column(column):
    if pa.types.is_list(column.type) or pa.types.is_struct(column.type):
        return pa.array([repr(value) for value in column.to_pylist()], pa.string())
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    return column


def _sort_table(table):
    columns = {name: _normalize_column(table[name]) for name in table.column_names}
    exact_cols = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        column.cast(pa.float32())
        for column in columns.values()
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + rounded_cols)}
    )
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Spark or Arrow tables have the same columns and rows, comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            expected_col = expected_col.cast(pa.float64()).to_numpy()
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col,
                rtol=tolerance,
                atol=tolerance / 100,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[0]}"
