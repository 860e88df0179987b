"""Retrain on reviewed live shipments and evaluate the candidate against the champion on later batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftguard.errors import InvalidDataError
from shiftguard.models import selection
from shiftguard.models.recipes import LogisticRecipe, TrainingSet
from shiftguard.models.scorer import Scorer
from shiftguard.operators.confusion import confusion_counts, with_rates
from shiftguard.operators.joins import salted_join
from shiftguard.operators.labels import get_latest_labels
from shiftguard.operators.ranking import ranking_metrics, compute_score_bounds
from shiftguard.operators.validation import keeps_every_rule, rule_violation_columns
from shiftguard.plans.experiment import Experiment, load_candidate
from shiftguard.plans.training import warm_start_model
from shiftguard.runtime import run_concurrently, create_local_df, materialize
from shiftguard.schema import FEATURES, ID, LABEL
from shiftguard.settings import DEFAULTS, ChampionPolicy, Settings
from shiftguard.sources.location import Location

CHAMPION, CANDIDATE = "champion", "candidate"
COMPARISON_SCHEMA = (
    "model_role string, n_fit bigint, n_val bigint, threshold double, pr_auc double, precision_positive double, "
    "recall_positive double, review_workload_per_1000 double, eligible boolean, recommended boolean"
)

_RETRAINING_FOLDS = ("train", "val")


def build_labelled_examples(
    live_shipments: DataFrame, review_outcomes: DataFrame, last_train_batch: int
) -> DataFrame:
    """Return the distinct labelled rows of ``live_shipments`` with their latest label and ``fold``.

    The fold is assigned by each shipment's first batch, so a redelivered shipment can't leak across the split.
    """
    fold = when(F.min("batch_no") <= last_train_batch, "train").otherwise("val")
    shipments = (
        live_shipments.groupBy(ID)
        .agg(fold.alias("fold"))
        .hint("merge")
        .join(get_latest_labels(review_outcomes), ID)
    )
    return salted_join(
        live_shipments, shipments.select(ID, LABEL, "fold"), [ID]
    ).distinct()


def is_eligible(metrics: Row, policy: ChampionPolicy) -> bool:
    """Return whether a model meets the policy's minimum recall and PR AUC."""
    return (
        metrics.recall_positive >= policy.min_recall
        and metrics.pr_auc >= policy.min_pr_auc
    )


def recommend_model_role(
    champion: Row, candidate: Row, policy: ChampionPolicy
) -> str | None:
    """Return the eligible model's role, if any. If both qualify, switching requires a PR AUC gain above the margin."""
    if not is_eligible(candidate, policy):
        return CHAMPION if is_eligible(champion, policy) else None
    keep_champion = (
        is_eligible(champion, policy)
        and candidate.pr_auc - champion.pr_auc <= policy.pr_auc_margin
    )
    return CHAMPION if keep_champion else CANDIDATE


def _evaluate_scorer(scorer: Scorer, val: DataFrame) -> Row:
    outcomes = selection.score_candidates({scorer.model_version: scorer.model}, val)
    rates = with_rates(
        outcomes.agg(*confusion_counts(col("score") >= scorer.threshold))
    )
    metrics = ranking_metrics(
        outcomes, [], compute_score_bounds(outcomes, val.count())
    ).crossJoin(rates)
    return metrics.select(
        lit(scorer.threshold),
        "pr_auc",
        "precision_positive",
        "recall_positive",
        1000 * col("review_rate"),
    ).first()


def _train_candidate(
    train: DataFrame, val: DataFrame, output: Location, settings: Settings
) -> Scorer:
    """Fit a logistic model, record it as an experiment, and return the model reloaded from storage."""
    recipe = LogisticRecipe()
    experiment = Experiment.next_in(output, train, val, settings)
    training = TrainingSet.of(train)
    models = {recipe.family: recipe.fit(training, settings.seed)}
    results = selection.evaluate_candidates(models, val, settings)
    experiment.record(
        {recipe.family: recipe}, models, results, training, tuning_stages={}
    )
    if not experiment.runs().first().roundtrip_ok:
        raise InvalidDataError(
            f"The candidate saved in {experiment.folder.path} doesn't repeat its scores"
        )
    return load_candidate(output, experiment.number, recipe.family)


def retrain_on_outcomes(
    live_shipments: DataFrame,
    review_outcomes: DataFrame,
    champion: Scorer,
    last_train_batch: int,
    output: Location,
    settings: Settings = DEFAULTS,
    train_candidate: Callable[
        [DataFrame, DataFrame, Location, Settings], Scorer
    ] = _train_candidate,
) -> DataFrame:
    """Train a candidate on shipments first seen up to ``last_train_batch`` and compare it with the champion on the rest.

    Writes the labelled ``examples``, their ``manifest``, the labelled rows that fail validation as ``set_aside``, and
    the returned ``comparison``, which is empty if either fold lacks a class. The default candidate, a logistic model,
    is saved and recorded as a new experiment in ``output``. This only makes a recommendation; no model is promoted.
    """
    output.require_unfrozen()
    is_valid = keeps_every_rule(FEATURES).eqNullSafe(True)
    reviewed = materialize(
        build_labelled_examples(
            live_shipments, review_outcomes, last_train_batch
        ).withColumn("_usable", is_valid)
    )
    valid_rows, invalid_rows = (
        reviewed.filter(col("_usable") == flag).drop("_usable")
        for flag in (True, False)
    )
    examples = output.write_tables(
        examples=valid_rows,
        manifest=valid_rows.select("fold", ID).distinct(),
        set_aside=invalid_rows.select("*", *rule_violation_columns(FEATURES)),
    )["examples"]
    class_counts = {
        (fold, label): count
        for fold, label, count in examples.groupBy("fold", LABEL).count().collect()
    }
    rows = []
    if len(class_counts) == 2 * len(_RETRAINING_FOLDS):
        train, val = (
            examples.filter(col("fold") == fold) for fold in _RETRAINING_FOLDS
        )
        model_metrics = run_concurrently(
            output.spark,
            lambda: _evaluate_scorer(champion, val),
            lambda: _evaluate_scorer(
                train_candidate(train, val, output, settings), val
            ),
        )
        fold_sizes = [
            class_counts[fold, 0] + class_counts[fold, 1] for fold in _RETRAINING_FOLDS
        ]
        policy = settings.champion
        for role, metrics in zip((CHAMPION, CANDIDATE), model_metrics):
            rows.append(
                (
                    role,
                    *fold_sizes,
                    *metrics,
                    is_eligible(metrics, policy),
                    role == recommend_model_role(*model_metrics, policy),
                )
            )
    return (output / "comparison").write_table(
        create_local_df(output.spark, rows, COMPARISON_SCHEMA)
    )


def warm_start_on_outcomes(
    live_shipments: DataFrame,
    review_outcomes: DataFrame,
    base_scorer: Scorer,
    additional_trees: int,
    last_train_batch: int,
    output: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """:func:`retrain_on_outcomes` in which the candidate is ``saved`` boosted trees with ``more_trees`` added.

    Only the reviewed shipments are read for that, not the rows of the first fit. The longer model is saved as
    ``grown``. A model that was built from some of the judging shipments is refused.
    """

    def warm_start_candidate(
        train: DataFrame, val: DataFrame, folder: Location, candidate_settings: Settings
    ) -> Scorer:
        if (
            base_scorer.lineage
            and not base_scorer.lineage.verified()
            .join(val.select(ID).distinct(), ID, "left_semi")
            .isEmpty()
        ):
            raise InvalidDataError(
                f"{base_scorer.model_version} has seen shipments from after batch {last_train_batch}"
            )
        warm_start_model(
            base_scorer,
            additional_trees,
            train,
            folder / "grown",
            candidate_settings.seed,
        )
        return Scorer.load(folder / "grown")

    return retrain_on_outcomes(
        live_shipments,
        review_outcomes,
        base_scorer,
        last_train_batch,
        output,
        settings,
        warm_start_candidate,
    )
