"""Freeze saved models as immutable releases and verify that corrupted copies are rejected."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if

from shiftguard.errors import MissingInputError, ModelRejectedError
from shiftguard.models.release import DOCUMENTS, MODEL, SERVING_RECORD, Release
from shiftguard.models.scorer import Scorer
from shiftguard.runtime import create_local_df, map_concurrently
from shiftguard.schema import FLAG, SCORE
from shiftguard.sources.location import Location

READY, UNAVAILABLE = "ready", "unavailable"
VERDICT_SCHEMA = "model_version string, trial string, verdict string, n_scored bigint, n_flagged bigint, mean_review_score double"

ReleaseDocuments = dict[str, dict[str, Any]]


def _scale_threshold(documents: ReleaseDocuments, factor: float) -> None:
    documents[SERVING_RECORD]["threshold"] *= factor


def _increment_intercept(documents: ReleaseDocuments) -> None:
    documents[MODEL]["model"]["intercept"] += 1


RELEASE_TRIALS: Mapping[str, Callable[[ReleaseDocuments], object]] = {
    "intact": lambda documents: None,
    "no_record": lambda documents: documents.pop(SERVING_RECORD),
    "zero_threshold": partial(_scale_threshold, factor=0.0),
    "halved_threshold": partial(_scale_threshold, factor=0.5),
    "edited_model": _increment_intercept,
}


def get_release_folder(output: Location, model_version: str) -> Location:
    """Return the release folder for a model version, URL-encoding the version so it is safe in a path."""
    return output / "releases" / f"v-{quote(model_version, safe='')}"


def _freeze_release(release: Release, folder: Location) -> None:
    if not folder.is_frozen():
        release.save(folder)
        folder.freeze("A release never changes")


def _create_trial_copy(
    release_folder: Location, trial: str, target: Location
) -> Location:
    """Copy a release and apply the trial's mutation. An unreadable release produces an empty copy."""
    with target.commit() as copy_folder, suppress(
        MissingInputError, KeyError, TypeError
    ):
        documents = {
            name: (release_folder.current() / name).read_json() for name in DOCUMENTS
        }
        RELEASE_TRIALS[trial](documents)
        for name, document in documents.items():
            (copy_folder / name).write_json(document)
    return target


def _summarize_trial_scores(scorer: Scorer, val: DataFrame) -> tuple:
    return READY, *scorer.score(val).agg(count("*"), count_if(FLAG), avg(SCORE)).first()


def _evaluate_release_copy(copy_folder: Location, val: DataFrame) -> tuple:
    try:
        scorer = Scorer.load(copy_folder)
    except (MissingInputError, ModelRejectedError) as error:
        return getattr(error, "verdict", UNAVAILABLE), 0, 0, None
    return _summarize_trial_scores(scorer, val)


def verify_release(folder: Location, val: DataFrame) -> DataFrame:
    """Score ``val`` with the release in ``folder`` and return a one-row summary. Raises if the release isn't ready."""
    scorer = Scorer.load(folder)
    return create_local_df(
        folder.spark,
        [(scorer.model_version, "intact", *_summarize_trial_scores(scorer, val))],
        VERDICT_SCHEMA,
    )


def run_release_trials(
    releases: Sequence[Release], val: DataFrame, output: Location
) -> DataFrame:
    """Freeze each release once, test a copy for each of the :data:`RELEASE_TRIALS`, and return the verdicts.

    Only copies that load successfully score ``val``. Writes ``releases``, the copies under ``trials``, and ``verdicts``.
    """

    def run_trial(case: tuple[str, str]) -> tuple:
        version, trial = case
        copy_folder = _create_trial_copy(
            get_release_folder(output, version),
            trial,
            get_release_folder(output / "trials" / trial, version),
        )
        return version, trial, *_evaluate_release_copy(copy_folder, val)

    for release in releases:
        _freeze_release(release, get_release_folder(output, release.model_version))
    cases = [
        (release.model_version, trial)
        for release in releases
        for trial in RELEASE_TRIALS
    ]
    rows = map_concurrently(output.spark, run_trial, cases)
    return (output / "verdicts").write_table(
        create_local_df(output.spark, rows, VERDICT_SCHEMA)
    )
