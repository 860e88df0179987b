"""A stateful streaming lag that links each row to its predecessor and handles arbitrarily late data.

A late row may fall between any two earlier rows, so storing only a key's last row isn't enough, and storing its full
history in one state entry would grow without bound. Instead, time is split into nested *buckets*, each with its own
state. A leaf bucket stores and links its rows. A parent bucket stores only the first and last row of each child and
links adjacent children; the root covers all time. Boundary rows can be merged in any order, so all levels are updated
in parallel, and each link is produced by exactly one level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from itertools import groupby, pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, struct, to_json, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKET_DURATIONS = (timedelta(hours=1), timedelta(days=32))

_ENTRY_COLUMNS = ["microseconds", "number", "content"]

# A row's timestamp in microseconds, numeric tiebreaker and JSON payload.
Entry = tuple[int, int, str]


class _BucketLevel(NamedTuple):
    """One level of the hierarchy: buckets of duration ``length`` with children of duration ``part_length``.

    A ``length`` of None covers all time. A ``part_length`` of None makes each child a single row.
    """

    part_length: int | None
    length: int | None

    def span_of(self, entry: Entry) -> int:
        return entry[0] // self.length if self.length else 0

    def part_of(self, entry: Entry) -> int | Entry:
        return entry[0] // self.part_length if self.part_length else entry

    def ends(self, entries: Iterable[Entry]) -> list[Entry]:
        """Return the first and last entry of each child, sorted and deduplicated."""
        children = (list(child) for _, child in groupby(sorted(entries), self.part_of))
        return [
            entry
            for child in children
            for entry in dict.fromkeys((child[0], child[-1]))
        ]

    def links(self, boundaries: Sequence[Entry]) -> set[tuple[str | None, str]]:
        """Return (previous, current) payload pairs between adjacent children. The root pairs its first row with None."""
        pairs = {
            (previous[2], current[2])
            for previous, current in pairwise(boundaries)
            if self.part_of(previous) != self.part_of(current)
        }
        return (
            pairs | {(None, boundaries[0][2])}
            if boundaries and not self.length
            else pairs
        )


def _iter_entries(pdf: pd.DataFrame) -> Iterator[Entry]:
    return zip(*(pdf[name].tolist() for name in _ENTRY_COLUMNS))


def link_to_previous(
    stream: DataFrame,
    key_col: str,
    order_cols: tuple[str, str],
    bucket_durations: Sequence[timedelta] = BUCKET_DURATIONS,
) -> DataFrame:
    """Emit a row of ``stream`` whenever it gets a new predecessor, attached as the struct column ``previous``.

    ``order_cols`` names a timestamp, which is dropped from the output, and a numeric tiebreaker; neither may be null.
    Rows are ordered within the string column ``key_col``, and duplicates are ignored. ``bucket_durations`` must be
    ascending, each a multiple of the previous one, and a key's rows in one leaf bucket must fit in a single task.
    """
    time_col, tiebreaker_col = order_cols
    durations_micros = [
        duration // timedelta(microseconds=1) for duration in bucket_durations
    ]
    levels = [
        _BucketLevel(*durations)
        for durations in pairwise([None, *durations_micros, None])
    ]

    def assign_buckets(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            bucketed_rows = [
                (key, level_index, level.span_of(entry), *entry)
                for key, group_pdf in pdf.groupby("key")
                for level_index, level in enumerate(levels)
                for entry in level.ends(_iter_entries(group_pdf))
            ]
            yield pd.DataFrame(
                bucketed_rows, columns=["key", "height", "span", *_ENTRY_COLUMNS]
            )

    def update_links(
        bucket_key: tuple[str, int, int],
        pdfs: Iterator[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        level = levels[bucket_key[1]]
        boundaries = stored_boundaries = list(zip(*state.get)) if state.exists else []
        for pdf in pdfs:
            boundaries = level.ends([*boundaries, *_iter_entries(pdf)])
        state.update(tuple(map(list, zip(*boundaries))))
        if new_links := level.links(boundaries) - level.links(stored_boundaries):
            yield pd.DataFrame(list(new_links), columns=["previous", "row"])

    payload_schema = stream.drop(time_col).schema
    entries_df = stream.select(
        to_json(array(key_col)),
        unix_micros(time_col),
        tiebreaker_col,
        to_json(struct(*payload_schema.names)),
    )
    return (
        entries_df.toDF("key", *_ENTRY_COLUMNS)
        .mapInPandas(
            assign_buckets,
            "key string, height int, span long, microseconds long, number long, content string",
        )
        .groupBy("key", "height", "span")
        .applyInPandasWithState(
            update_links,
            outputStructType="previous string, row string",
            stateStructType="microseconds array<long>, numbers array<long>, contents array<string>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            *(
                from_json(name, payload_schema).alias(name)
                for name in ("row", "previous")
            )
        )
        .select("row.*", "previous")
    )
