"""Inject controlled distribution shifts and data faults into real rows to test the model and its monitoring.

A scenario maps random draws to column updates. All draws are independent of the label.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, least, lit, rint, when

from shiftguard.functions.draws import KeyedRandom
from shiftguard.functions.features import value_per_kg
from shiftguard.functions.numeric import clip
from shiftguard.schema import (
    COMMODITIES,
    COMMODITY,
    COMPLETENESS,
    DEVIATION,
    DISCREPANCIES,
    DOCUMENTS,
    EXPEDITED,
    HISTORY,
    MODE,
    PERIOD,
    RARITY,
    RATIO,
    VALUE,
    WEIGHT,
)

ColumnUpdates = dict[str, Column]

# The share of each commodity, in vocabulary order, under a major shift.
MAJOR_COMMODITY_MIX = dict(
    zip(COMMODITIES, (0.35, 0.05, 0.10, 0.05, 0.15, 0.15, 0.05, 0.10))
)
_COMPLETENESS_RANGE = (0.05, 1.0)


def _round_half_even(value: Column, decimals: int) -> Column:
    return rint(value * 10**decimals) / 10**decimals


def _replace_with_probability(
    draws: KeyedRandom,
    name: str,
    probability: float | Column,
    value: Column | str | int | None,
) -> ColumnUpdates:
    return {name: when(draws.chance(name, probability), value).otherwise(col(name))}


def _switch_road_to_air(draws: KeyedRandom, probability: float) -> ColumnUpdates:
    return _replace_with_probability(
        draws, MODE, when(col(MODE) == "road", probability), "air"
    )


def _apply_lognormal_noise(
    draws: KeyedRandom, name: str, log_mean: float, log_stddev: float
) -> Column:
    return _round_half_even(
        col(name) * exp(draws.normal(name, log_mean, log_stddev)), 2
    )


def _build_numeric_updates(
    value: Column, weight: Column, completeness_drop: float
) -> ColumnUpdates:
    return {
        VALUE: value,
        WEIGHT: weight,
        RATIO: _round_half_even(value_per_kg(value, weight), 4),
        COMPLETENESS: clip(col(COMPLETENESS) - completeness_drop, *_COMPLETENESS_RANGE),
    }


def _subtle_shift(draws: KeyedRandom) -> ColumnUpdates:
    return _build_numeric_updates(
        _apply_lognormal_noise(draws, VALUE, 0.0, 0.03), col(WEIGHT), 0.02
    ) | _switch_road_to_air(draws, 0.04)


def _moderate_shift(draws: KeyedRandom) -> ColumnUpdates:
    return (
        _build_numeric_updates(
            _apply_lognormal_noise(draws, VALUE, 0.0, 0.08), col(WEIGHT), 0.05
        )
        | _switch_road_to_air(draws, 0.18)
        | _replace_with_probability(draws, COMMODITY, 0.12, "electronics")
        | _replace_with_probability(draws, EXPEDITED, 0.08, 1)
    )


def _major_shift(draws: KeyedRandom) -> ColumnUpdates:
    return {
        **_build_numeric_updates(
            _apply_lognormal_noise(draws, VALUE, 0.25, 0.18),
            _apply_lognormal_noise(draws, WEIGHT, -0.05, 0.12),
            0.12,
        ),
        **_replace_with_probability(draws, EXPEDITED, 0.22, 1),
        MODE: draws.choice(MODE, {"sea": 0.15, "air": 0.85}),
        COMMODITY: draws.choice(COMMODITY, MAJOR_COMMODITY_MIX),
        DEVIATION: clip(
            col(DEVIATION) + draws.normal(DEVIATION, 0.35, 0.15), -1.5, 6.0
        ),
    }


def _nullify_randomly(
    draws: KeyedRandom, null_rates: Mapping[str, float | Column]
) -> ColumnUpdates:
    return {
        name: _replace_with_probability(draws, name, rate, None)[name]
        for name, rate in null_rates.items()
    }


def _missingness_fault(draws: KeyedRandom) -> ColumnUpdates:
    documents_null_rate = when(col(COMPLETENESS) < 0.55, 0.12).otherwise(0.10)
    return _nullify_randomly(
        draws,
        {
            COMPLETENESS: 0.225,
            DOCUMENTS: documents_null_rate,
            HISTORY: 0.10,
            RARITY: 0.095,
            DEVIATION: 0.11,
        },
    )


def _unseen_category_fault(draws: KeyedRandom) -> ColumnUpdates:
    return _replace_with_probability(
        draws, MODE, 0.08, "drone"
    ) | _replace_with_probability(draws, COMMODITY, 0.05, "luxury_goods")


SHIFT_SCENARIOS = ("subtle", "moderate", "major")
FAULT_SCENARIOS = ("missingness", "unseen_category")
SCENARIOS: dict[str, Callable[[KeyedRandom], ColumnUpdates]] = {
    "none": lambda draws: {},
    "subtle": _subtle_shift,
    "moderate": _moderate_shift,
    "major": _major_shift,
    "missingness": _missingness_fault,
    "unseen_category": _unseen_category_fault,
}


def require_known_scenarios(scenarios: Sequence[str]) -> None:
    """Raise ``ValueError`` if any name is not in :data:`SCENARIOS`."""
    unknown = sorted(set(scenarios) - set(SCENARIOS))
    if unknown:
        raise ValueError(f"Unknown scenarios {unknown}; choose from {list(SCENARIOS)}")


def _apply_conditional_updates(
    df: DataFrame, cases: Sequence[tuple[Column, ColumnUpdates]]
) -> DataFrame:
    """Apply each set of updates to the rows matching its condition, in a single projection."""
    columns: ColumnUpdates = {}
    for condition, updates in cases:
        for name, value in updates.items():
            columns[name] = (
                columns[name].when(condition, value)
                if name in columns
                else when(condition, value)
            )
    return df.withColumns(
        {name: column.otherwise(col(name)) for name, column in columns.items()}
    )


def apply_scenarios(
    df: DataFrame, scenarios: Sequence[str], draws: KeyedRandom
) -> DataFrame:
    """Apply the scenario named in each row's ``scenario`` column. Expects valid rows."""
    require_known_scenarios(scenarios)
    return _apply_conditional_updates(
        df,
        [
            (col("scenario") == name, SCENARIOS[name](draws.within(name)))
            for name in scenarios
        ],
    )


def build_scenario_batches(
    df: DataFrame, scenarios: Sequence[str], draws: KeyedRandom
) -> DataFrame:
    """Union one transformed copy of ``df`` per scenario, tagged with a ``scenario`` column. Expects valid rows."""
    require_known_scenarios(scenarios)
    batches = (
        df.withColumns({**SCENARIOS[name](draws.within(name)), "scenario": lit(name)})
        for name in dict.fromkeys(scenarios)
    )
    return reduce(DataFrame.union, batches)


def inject_missing_values(
    df: DataFrame, null_rates: Mapping[str, float | Column], draws: KeyedRandom
) -> DataFrame:
    """Set each column in ``null_rates`` to null with the given probability, which may vary by row."""
    unknown = sorted(set(null_rates) - set(df.columns))
    if unknown:
        raise ValueError(f"Can't blank the unknown columns {unknown}")
    return df.withColumns(_nullify_randomly(draws, null_rates))


def _temporal_drift_updates(
    draws: KeyedRandom,
    value: float,
    completeness: float,
    rarity: float,
    expedited: float,
    to_air: float,
) -> ColumnUpdates:
    return {
        VALUE: col(VALUE) * value,
        COMPLETENESS: clip(col(COMPLETENESS) * completeness, *_COMPLETENESS_RANGE),
        RARITY: clip(col(RARITY) + rarity, 0.0, 1.0),
        **_replace_with_probability(draws, EXPEDITED, expedited, 1),
        **_switch_road_to_air(draws, to_air),
    }


def apply_drift_by_period(
    df: DataFrame, draws: KeyedRandom, first_period: int = 2
) -> DataFrame:
    """Apply mild drift to ``first_period`` and stronger drift to later periods. Expects valid rows."""
    mild_updates = _temporal_drift_updates(
        draws, value=1.12, completeness=0.94, rarity=0.04, expedited=0.06, to_air=0.10
    )
    strong_updates = _temporal_drift_updates(
        draws, value=1.30, completeness=0.86, rarity=0.12, expedited=0.10, to_air=0.18
    )
    strong_updates[DISCREPANCIES] = least(
        col(DISCREPANCIES) + draws.poisson(DISCREPANCIES, 0.35), lit(20)
    )
    period = col(PERIOD)
    return _apply_conditional_updates(
        df,
        [
            (period == first_period, mild_updates),
            (period > first_period, strong_updates),
        ],
    )
