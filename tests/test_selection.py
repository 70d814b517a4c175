"""Tests for cross-validation, tuning, model promotion, calibration and segmentation."""

import numpy as np
import pytest

from churn_spark.domain import (
    FORWARD_LABEL,
    LABEL,
    PROBABILITY,
    WEEKLY,
    InsufficientDataError,
)
from churn_spark.models import calibration, fitting
from churn_spark.models.fitting import fit_forest, forecast_forest_params
from churn_spark.models.scoring import score
from churn_spark.models.segments import with_segments
from churn_spark.models.storage import ModelFolder
from churn_spark.operators.sampling import stratified_folds
from churn_spark.plans import at_risk, selection, steps
from churn_spark.plans.inputs import load_records_with_outcome
from churn_spark.sources.store import Store
from tests.support import (
    AS_OF,
    assert_same_rows,
    create_df,
    make_source,
    pairwise_auc,
    stopped_at_commit,
)


def test_cross_validation_uses_stratified_folds_and_reaches_high_auc(spark, medium):
    folds = selection.cross_validate(spark, medium).toPandas()
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    assert (
        folds.n_rows.sum()
        == folds.n_total[0]
        == steps.trainable_records(spark, medium).count()
    )
    assert np.ptp(folds.n_churned) <= 1 and np.ptp(folds.n_rows - folds.n_churned) <= 1
    np.testing.assert_allclose(folds.mean_auc, folds.roc_auc.mean())
    np.testing.assert_allclose(folds.std_auc, folds.roc_auc.std(ddof=0), atol=1e-12)
    assert folds.mean_auc[0] >= 0.99


def test_tuning_prepares_each_fold_once_for_all_depths(spark, small, monkeypatch):
    calls, original_examples = [], fitting._examples
    monkeypatch.setattr(
        fitting,
        "_examples",
        lambda *args: calls.append(args) or original_examples(*args),
    )
    monkeypatch.setattr(selection, "CANDIDATE_DEPTHS", (1, 2))
    results = selection.tune_forest(spark, small).where("roc_auc IS NOT NULL")
    assert_same_rows(
        results.select("max_depth", "fold"),
        [(depth, fold) for depth in (1, 2) for fold in range(5)],
    )
    assert len(calls) == 5


def test_cross_validation_requires_both_classes_in_every_fold(spark, tmp_path):
    summary = [
        (1, n, "2025-01-01", "2025-02-01" if n < 4 else "2025-08-20", 50, 500)
        for n in range(20)
    ]
    with pytest.raises(InsufficientDataError, match="at least 5"):
        selection.cross_validate(
            spark, make_source(tmp_path, customer_tx_summary=summary)
        )


def test_tuning_selects_depth_with_highest_mean_auc(spark, medium):
    results = selection.tune_forest(spark, medium).toPandas()
    mean_aucs = results.groupby("max_depth").roc_auc.mean()
    assert list(mean_aucs.index) == [3, 6, 12] and len(results) == 15
    assert (results.groupby("fold").n_rows.nunique() == 1).all()
    assert (results.is_best == (results.max_depth == mean_aucs.idxmax())).all()
    records = load_records_with_outcome(spark, medium, AS_OF).toPandas()
    assert (
        mean_aucs.max()
        >= pairwise_auc(records[FORWARD_LABEL], -records.last12weeks_order_count) - 0.03
    )

    folds = stratified_folds(
        load_records_with_outcome(spark, medium, AS_OF),
        FORWARD_LABEL,
        WEEKLY.unique_key,
    )
    shallow_model = fit_forest(
        folds.where("fold != 2"), WEEKLY, FORWARD_LABEL, forecast_forest_params(3)
    )
    scored = score(folds.where("fold = 2"), shallow_model).toPandas()
    (reported_auc,) = results.query("max_depth == 3 and fold == 2").roc_auc
    assert reported_auc == pytest.approx(
        pairwise_auc(scored[FORWARD_LABEL], scored[PROBABILITY].round(6)), abs=1e-12
    )


def test_challenger_is_promoted_only_if_strictly_better(spark, medium, out):
    scored = selection.model_promotion(spark, medium, output_dir=out).toPandas()
    held_out = scored[scored.is_test]
    live_auc = pairwise_auc(held_out[LABEL], held_out.live_probability)
    challenger_auc = pairwise_auc(held_out[LABEL], held_out.challenger_probability)
    decision = Store(spark, out).notes["weekly"]["promotion"]
    assert (
        decision["live"]["roc_auc"],
        decision["challenger"]["roc_auc"],
    ) == pytest.approx((live_auc, challenger_auc))
    assert (
        challenger_auc > max(live_auc, 0.99)
        and decision["promoted"]
        and scored.promoted.all()
    )

    with stopped_at_commit():
        selection.model_promotion(spark, medium, model_dir=out, output_dir=out)
    folder = ModelFolder(spark, out)
    promoted_name = decision["challenger"]["model"]
    assert folder.live(WEEKLY).name == promoted_name
    assert {model.name for model in folder.of_family(WEEKLY)} == {
        "weekly_forest",
        promoted_name,
    }

    assert (
        not selection.model_promotion(spark, medium, model_dir=out, output_dir=out)
        .first()
        .promoted
    )
    assert ModelFolder(spark, out).live(WEEKLY).name == promoted_name


def reference_isotonic_regression(
    outcomes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute isotonic regression by brute force using the max-min formula.

    Each fitted value is the maximum over start indices of the minimum mean over end indices.
    """
    cum_outcomes = np.cumsum([0, *outcomes])
    cum_counts = np.cumsum([0, *counts])
    return [
        max(
            np.min(
                (cum_outcomes[i + 1 :] - cum_outcomes[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            )
            for start in range(i + 1)
        )
        for i in range(len(counts))
    ]


@pytest.mark.usefixtures("unmerged_partitions")
def test_calibration_matches_isotonic_regression_and_can_be_loaded(spark, small, out):
    result = selection.calibrate_probabilities(spark, small, output_dir=out)
    by_score = result.toPandas().groupby(PROBABILITY)
    expected = reference_isotonic_regression(
        by_score[FORWARD_LABEL].sum(), by_score.size()
    )
    np.testing.assert_allclose(
        by_score[calibration.CALIBRATED_PROBABILITY].agg(["min", "max"]).T,
        [expected] * 2,
        atol=1e-12,
    )

    new_scores = create_df(spark, f"{PROBABILITY} double", [(0.0,), (1.0,), (None,)])
    calibrated = calibration.calibrate(
        new_scores, calibration.load_calibration(spark, out)
    )
    assert_same_rows(
        calibrated,
        [(0.0, float(expected[0])), (1.0, float(expected[-1])), (None, None)],
    )


def test_outlook_applies_saved_calibration_to_current_scores(spark, small, out):
    curve = (
        selection.calibrate_probabilities(spark, small, output_dir=out)
        .toPandas()
        .sort_values(PROBABILITY)
    )
    scores = steps.weekly_probabilities(spark, small).toPandas()
    scores["chance"] = np.interp(
        scores[PROBABILITY].round(6),
        curve[PROBABILITY],
        curve[calibration.CALIBRATED_PROBABILITY],
    )
    outlook = selection.calibrated_outlook(spark, small, calibration_dir=out).select(
        "company_id", "expected_churners"
    )
    assert dict(outlook.collect()) == pytest.approx(
        scores.groupby("company_id").chance.sum().to_dict()
    )
    assert Store(spark, out).version == 1


def compute_lloyd_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
    for _ in range(100):
        distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[distances.argmin(axis=1) == n].mean(axis=0)
                for n in set(distances.argmin(axis=1))
            ]
        )
    return distances.min(axis=1).sum()


def test_segments_are_compact_deterministic_and_ordered_by_size(spark, medium):
    result = at_risk.at_risk_segments(spark, medium)
    assert_same_rows(
        result.drop("segment"), steps.flagged_customers(spark, medium).drop(PROBABILITY)
    )
    assert_same_rows(result, at_risk.at_risk_segments(spark, medium))

    rows = result.toPandas()
    log_features = np.log1p(rows[list(WEEKLY.features)].clip(lower=0).to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    sizes = np.bincount(rows.segment)
    assert len(sizes) == 4 and sizes[-1] > 0 and (np.diff(sizes) <= 0).all()
    centroids = [points[rows.segment == n].mean(axis=0) for n in range(4)]
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.99
    best_cost = min(
        compute_lloyd_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert distances[rows.index, rows.segment].sum() <= 1.15 * best_cost


def test_segment_count_is_capped_by_distinct_points(spark):
    df = create_df(spark, "a int, b int", [(-5, 3), (0, 3), (0, 3), (9, 3)])
    assert_same_rows(
        with_segments(df, ["a", "b"]), [(-5, 3, 0), (0, 3, 0), (0, 3, 0), (9, 3, 1)]
    )
    assert with_segments(df.limit(0), ["a", "b"]).collect() == []
