"""Ingest source files, validate them and split them into training datasets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    trim,
    when,
)

from shiftguard.errors import InvalidDataError, MissingInputError
from shiftguard.functions.numeric import finite
from shiftguard.functions.rules import is_valid
from shiftguard.operators import splits, validation
from shiftguard.operators.leakage import require_disjoint_folds
from shiftguard.operators.reshape import record, stack_records
from shiftguard.runtime import run_concurrently, materialize
from shiftguard.schema import (
    FOLDS,
    ID,
    LABEL,
    PERIOD,
    RULES,
    SHIPMENT_COLUMNS,
    TABLE_SCHEMAS,
    ColumnRule,
)
from shiftguard.settings import DEFAULTS, Settings
from shiftguard.sources import deliveries
from shiftguard.sources.location import Location


def ingest_csv(lines: DataFrame, output: Location) -> DataFrame:
    """Parse raw CSV lines and return typed rows with their file name, line number and ``malformed`` flag.

    Writes ``shipments`` (the well-formed rows), a CSV copy in ``export``, ``malformed_lines``, and
    ``file_checks`` with each file's header issues.
    """
    if lines.isEmpty():
        raise MissingInputError("There are no CSV lines to ingest")
    parsed_df = materialize(deliveries.parse_lines(lines))
    shipments = parsed_df.filter(~col("malformed")).select(*SHIPMENT_COLUMNS)
    tables = {
        "shipments": shipments,
        "malformed_lines": parsed_df.filter("malformed").select(
            "file_name", "line_no", "line_text"
        ),
        "file_checks": deliveries.validate_headers(lines),
    }
    run_concurrently(
        output.spark,
        lambda: output.write_tables(**tables),
        lambda: deliveries.export_csv(shipments, output / "export"),
    )
    return parsed_df.drop("line_text")


def _cast_for_validation(rule: ColumnRule, source_type: str | None) -> Column:
    value = col(rule.name) if source_type else lit(None)
    if source_type in (rule.dtype, None) or not rule.bounds:
        return value.cast(rule.dtype)
    text = nullif(trim(value.cast("string")), lit(""))
    number = (value if source_type == "boolean" else text).try_cast("double")
    return when(text.isNotNull(), coalesce(number, lit(math.inf)))


def conform_schema(shipments: DataFrame) -> DataFrame:
    """Cast the 19 columns to types that the rules can validate, without masking invalid values.

    Numeric columns stored in another type are cast to double, so a label of 0.6 still fails validation. Unparseable
    numbers become infinity, which fails every range check. Blank strings and absent columns are treated as missing.
    """
    source_types = dict(shipments.dtypes)
    return shipments.select(
        *(
            _cast_for_validation(rule, source_types.get(name)).alias(name)
            for name, rule in RULES.items()
        )
    )


def _find_column_name_issues(shipments: DataFrame) -> DataFrame:
    violations = validation.check_column_names(lit(shipments.columns))
    checks = [
        record(check_name=check, names=names) for check, names in violations.items()
    ]
    return stack_records(
        shipments.sparkSession.range(1, numPartitions=1), [], checks
    ).select(
        "check_name", explode("names").alias("column_name"), lit(0.0).alias("observed")
    )


def validate_dataset(
    shipments: DataFrame,
    output: Location,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Check a labelled table as it is stored, write ``validation_report.json`` and return the issues.

    In ``strict`` mode any issue is an error, raised after the report is written.
    """
    conformed_df = conform_schema(shipments)
    by_period = conformed_df.filter(is_valid(RULES[PERIOD])).groupBy(
        col(PERIOD).cast("int")
    )
    stats_df, period_rates = run_concurrently(
        output.spark,
        lambda: materialize(validation.compute_column_statistics(conformed_df)),
        lambda: dict(sorted(by_period.agg(avg(finite(LABEL))).collect())),
    )
    issues_df = _find_column_name_issues(shipments).union(
        validation.find_validation_issues(stats_df, settings.validation)
    )
    column_stats, issues = run_concurrently(
        output.spark, stats_df.collect, issues_df.collect
    )
    report_file = output / "validation_report.json"
    report_file.write_json(
        {
            "ok": not issues,
            "n_rows": column_stats[0].n_rows,
            "missing_rates": {
                row.column_name: row.n_missing / max(row.n_rows, 1)
                for row in column_stats
            },
            "positive_rate": column_stats[0].positive_rate,
            "positive_rate_by_period": period_rates,
            "issues": [issue.asDict() for issue in sorted(issues)],
        }
    )
    if strict and issues:
        raise InvalidDataError(
            f"The table has {len(issues)} issues; see {report_file.path}"
        )
    return issues_df


def quarantine_invalid_rows(
    shipments: DataFrame, output: Location
) -> dict[str, DataFrame]:
    """Write and return ``valid`` (deduplicated shipments) and ``quarantine`` (invalid rows with failure reasons)."""
    return output.write_tables(
        valid=validation.get_valid_shipments(shipments),
        quarantine=validation.get_quarantined_shipments(shipments),
    )


def require_valid_shipments(shipments: DataFrame, dataset_name: str) -> None:
    """Raise ``InvalidDataError`` if ``shipments`` is empty or contains an invalid row."""
    n_rows, n_valid = shipments.agg(
        count("*"), count_if(validation.keeps_every_rule())
    ).first()
    if not n_rows or n_valid < n_rows:
        raise InvalidDataError(
            f"The {dataset_name} rows can't be used: {n_valid} of {n_rows} are valid"
        )


def _require_strategy(strategy: str) -> None:
    if strategy not in splits.STRATEGIES:
        raise ValueError(
            f"Unknown split strategy {strategy!r}; choose from {list(splits.STRATEGIES)}"
        )


def _count_rows_per_fold(folds_df: DataFrame) -> dict[str, int]:
    return dict.fromkeys(FOLDS, 0) | dict(folds_df.groupBy("fold").count().collect())


def write_folds(
    valid_df: DataFrame, output: Location, strategy: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split stored or materialized valid shipments and return them with their ``fold``.

    Writes ``folds`` (partitioned by fold) and ``manifest`` (the ids in each fold). ``manifest.json``
    is written only after the stored folds are verified to be disjoint and complete.
    """
    _require_strategy(strategy)
    if strategy == "time":
        assigned_df = splits.time_split(valid_df, settings.split)
        planned_counts = _count_rows_per_fold(assigned_df)
        if not all(planned_counts.values()):
            raise InvalidDataError(
                f"The time split would leave a fold empty: {planned_counts}"
            )
        expected_total = sum(planned_counts.values())
    else:
        assigned_df = splits.stratified_split(valid_df, settings.seed, settings.split)
        expected_total = valid_df.count()

    folds_df = (output / "folds").write_table(assigned_df, partition_by=["fold"])
    fold_counts, _, _ = run_concurrently(
        output.spark,
        lambda: _count_rows_per_fold(folds_df),
        lambda: require_disjoint_folds(folds_df),
        lambda: (output / "manifest").write_table(folds_df.select("fold", ID)),
    )
    if sum(fold_counts.values()) != expected_total:
        raise InvalidDataError(
            f"The folds hold {sum(fold_counts.values())} of {expected_total} shipments"
        )
    (output / "manifest.json").write_json(
        {"strategy": strategy, "seed": settings.seed, "counts": fold_counts}
    )
    return folds_df


def read_fold(output: Location, fold: str) -> DataFrame:
    """Read one fold written to ``output`` by :func:`write_folds`. Partition pruning skips the other folds."""
    (output / "manifest.json").require("finished split")
    folds_df = (output / "folds").read_table(
        f"{TABLE_SCHEMAS['shipments']}, fold string"
    )
    return folds_df.filter(col("fold") == fold).drop("fold")


def build_splits(
    shipments: DataFrame,
    output: Location,
    strategy: str = "stratified",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate a labelled table, quarantine invalid rows and write the rest as train, val and test folds."""
    _require_strategy(strategy)
    validate_dataset(shipments, output, settings)
    return write_folds(
        quarantine_invalid_rows(conform_schema(shipments), output)["valid"],
        output,
        strategy,
        settings,
    )
