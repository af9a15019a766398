"""Evaluate the models on held-out synthetic market data with known parameters."""

import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadlake.models import alert_risk, anomalies, forecast, regimes, tiers
from spreadlake.models.history import build_minute_examples, split_train_test
from spreadlake.operators.alerts import get_current_thresholds
from spreadlake.operators.quotes import filter_valid_observations
from spreadlake.plans import learning
from spreadlake.session import pin
from spreadlake.sources.tables import read_table
from tests.support import (
    BASE_EPOCH_S,
    make_df,
    datetime_at,
    quote,
    series,
    make_spread_df,
    collect_sorted,
)

N_MINUTES, CUTOFF = 500, datetime_at(60 * 250)
SCALES = {"tight": 0.1, "wide": 2.0, "unseen": 0.5}


@pytest.fixture(scope="module")
def market() -> list[tuple]:
    """Generate spreads that revert to each book's baseline, with gaps and bad ticks."""
    rng, points = np.random.default_rng(1), []
    for book, scale in SCALES.items():
        log_deviation = 0.0
        for second in range(0, 60 * N_MINUTES, 6):
            log_deviation = 0.95 * log_deviation + 0.12 * rng.normal()
            if second // 60 % 97 and (
                book != "unseen" or datetime_at(second) >= CUTOFF
            ):
                points.append(
                    (
                        book,
                        second,
                        round(
                            scale
                            * math.exp(log_deviation)
                            * rng.choice([1] * 300 + [-1, 500]),
                            3,
                        ),
                    )
                )
    return points


@pytest.fixture(scope="module")
def examples(spark, market):
    return pin(build_minute_examples(series(spark, market)))


def test_features_do_not_leak_target_minute(spark, market, examples):
    perturbed_points = [
        (book, second, spread + 5 * (second >= 60 * 300))
        for book, second, spread in market
    ]

    def collect_features(df) -> list[tuple]:
        return collect_sorted(
            df.filter(F.col("minute") <= BASE_EPOCH_S + 60 * 300).drop(
                "next_level", "next_highest"
            )
        )

    assert collect_features(
        build_minute_examples(series(spark, perturbed_points))
    ) == collect_features(examples)
    train_df, test_df = split_train_test(examples, CUTOFF)
    assert (
        train_df.agg(F.max("minute")).first()[0] + 60
        == test_df.agg(F.min("minute")).first()[0]
    )


def test_forecast_beats_last_value_baseline(examples):
    train_df, test_df = split_train_test(examples, CUTOFF)
    model = forecast.SpreadForecaster.fit(train_df)
    assert forecast.SpreadForecaster.fit(train_df.repartition(3)) == model
    for book in SCALES:
        errors = forecast.evaluate_forecasts(
            model.predict(test_df.filter(F.col("book") == book))
        )
        assert errors["forecast"] < 0.95 * errors["previous"]


def test_alert_risk_beats_baseline_auc_and_is_calibrated(spark, examples):
    threshold_rows = [
        *((book, 1.6 * scale) for book, scale in SCALES.items()),
        ("off", None),
    ]
    thresholds_df = make_df(spark, threshold_rows, "book STRING, threshold DOUBLE")
    train_df, test_df = split_train_test(
        alert_risk.with_alert_label(examples, thresholds_df), CUTOFF
    )
    predictions_df = alert_risk.AlertRiskModel.fit(train_df).predict(test_df)

    alerted, probability = map(
        np.array, zip(*predictions_df.select("alerted", "probability").collect())
    )
    pairwise_auc = (
        np.sign(probability[alerted][:, None] - probability[~alerted]).mean() / 2 + 0.5
    )
    assert alert_risk.area_under_roc(predictions_df) == pytest.approx(
        pairwise_auc, abs=1e-9
    )
    assert (
        pairwise_auc
        > alert_risk.area_under_roc(alert_risk.AlertRiskModel().predict(test_df))
        > 0.5
    )
    assert probability.mean() == pytest.approx(alerted.mean(), abs=0.08)
    assert (
        alert_risk.AlertRiskModel.fit(train_df.filter("alerted"))
        == alert_risk.AlertRiskModel()
    )


def within_cluster_sse(clusters: list[np.ndarray]) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def optimal_1d_kmeans_cost(sorted_values: np.ndarray, n_clusters: int) -> float:
    """Compute the minimum SSE by dynamic programming, since optimal clusters of sorted values are contiguous."""
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(sorted_values**power)) for power in (1, 2)
    )
    min_costs = np.append(0, np.full(len(sorted_values), np.inf))
    for _ in range(n_clusters):
        for end in range(len(sorted_values), 0, -1):
            segment_costs = (
                prefix_squares[end]
                - prefix_squares[:end]
                - (prefix_sums[end] - prefix_sums[:end]) ** 2 / np.arange(end, 0, -1)
            )
            min_costs[end] = (min_costs[:end] + segment_costs).min()
    return min_costs[-1]


@pytest.mark.parametrize("n_books, places", [(40, 1), (6_000, 9)])
def test_tier_clustering_is_near_optimal(spark, n_books, places):
    log_medians = np.sort(
        np.random.default_rng(2).lognormal(size=n_books).round(places)
    )
    features_df = make_df(
        spark, zip(log_medians, 2 * log_medians), "log_median DOUBLE, log_p95 DOUBLE"
    )
    actual = np.array(collect_sorted(tiers.assign_tiers(features_df)))
    assert list(actual[:, 2]) == sorted(actual[:, 2])
    assert within_cluster_sse(
        [actual[actual[:, 2] == tier, :2] for tier in range(4)]
    ) <= 1.25 * 5 * optimal_1d_kmeans_cost(log_medians, 4)


def test_fewer_distinct_books_give_fewer_tiers(spark):
    spreads = {"a": 0.5, "b": 0.5, "c": -1.0, "d": 0.0}
    rows = [quote(0, book, spread) for book, spread in spreads.items()] * 60 + [
        quote(0, "rare")
    ]
    result_df = tiers.compute_liquidity_tiers(
        filter_valid_observations(make_spread_df(spark, rows))
    )
    assert collect_sorted(result_df.select("book", "tier")) == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
        ("d", 0),
    ]


def test_regimes_are_recovered_on_held_out_books(spark):
    rng = np.random.default_rng(3)
    true_regimes = {}
    rows = [("flat", BASE_EPOCH_S, 0.0), ("flat", BASE_EPOCH_S + 60, -0.1)]
    transition_matrix = np.array(
        [[0.95, 0.04, 0.01], [0.15, 0.8, 0.05], [0.1, 0.2, 0.7]]
    )
    for book, scale in {"a": 0.1, "b": 3.0, "held_out": 0.7}.items():
        state = 0
        for minute in range(-1_500, 1_500):
            state = rng.choice(3, p=transition_matrix[state])
            if minute % 211:
                true_regimes[book, 60 * minute] = regimes.REGIMES[state]
                rows.append(
                    (
                        book,
                        BASE_EPOCH_S + 60 * minute,
                        scale * math.exp(rng.normal([0, 0.6, 1.6][state], 0.15)),
                    )
                )
    sequences_df = pin(
        regimes.build_daily_sequences(
            make_df(spark, rows, "book STRING, minute BIGINT, level DOUBLE")
        )
    )

    model = regimes.RegimeModel.fit(sequences_df.filter("book != 'held_out'"))
    labels = collect_sorted(model.label(sequences_df))

    assert model.transitions == pytest.approx(transition_matrix, abs=0.05)
    assert len(labels) == len(rows)
    assert (
        np.mean(
            [true_regimes[row[:2]] == row[3] for row in labels if row[0] == "held_out"]
        )
        > 0.97
    )
    assert [sum(row[5:]) for row in labels] == pytest.approx(
        [1] * len(labels), abs=1e-5
    )


def test_regime_posteriors_match_forward_backward_across_day_boundaries(spark):
    rng = np.random.default_rng(5)
    model = regimes.RegimeModel.prior()
    segments = [
        range(-1_450, -1_445),
        range(-1_443, 1_443),
        range(2_870, 2_880),
        range(2_881, 2_885),
    ]
    rows = [
        ("a", BASE_EPOCH_S + 60 * minute, math.exp(rng.uniform(0, 0.5)))
        for segment in segments
        for minute in segment
    ]
    sequences_df = pin(
        regimes.build_daily_sequences(
            make_df(spark, rows, "book STRING, minute BIGINT, level DOUBLE")
        )
    )
    excess_by_minute = dict(
        sequences_df.select(F.inline("minutes")).select("minute", "excess").collect()
    )

    expected = []
    for segment in segments:
        values = np.array(
            [excess_by_minute[BASE_EPOCH_S + 60 * minute] for minute in segment]
        )[:, None]
        emissions = np.exp(
            -((values - model.means) ** 2) / model.variances / 2
        ) / np.sqrt(model.variances)
        forward = [model.initial * emissions[0]]
        backward = [np.ones(3)]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
            forward.append(
                forward[-1] / forward[-1].sum() @ model.transitions * forward_emission
            )
            backward.append(
                model.transitions
                @ (backward_emission * backward[-1] / backward[-1].sum())
            )
        joint = np.array(forward) * backward[::-1]
        expected += (joint.max(axis=1) / joint.sum(axis=1)).tolist()
    labels = collect_sorted(
        model.label(sequences_df).select("minute_start", "probability")
    )
    assert [probability for _, probability in labels] == pytest.approx(
        expected, abs=1e-6
    )


def test_models_write_metrics_to_report_table(spark, awkward_dir, tmp_path):
    forecasts_df = learning.forecast_spread(spark, awkward_dir, reports=str(tmp_path))
    predictions_df = learning.predict_alerts(spark, awkward_dir, reports=str(tmp_path))
    learning.spread_regimes(spark, awkward_dir, reports=str(tmp_path))
    metrics = {
        (row.job, row.metric): row.value
        for row in spark.read.parquet(str(tmp_path)).collect()
    }
    for name, error in forecast.evaluate_forecasts(forecasts_df).items():
        assert metrics["forecast_spread", f"{name}_error"] == pytest.approx(error)
    assert metrics["predict_alerts", "area_under_roc"] == pytest.approx(
        alert_risk.area_under_roc(predictions_df)
    )
    assert metrics["predict_alerts", "converged"] == 1
    assert sum(
        metrics["spread_regimes", f"calm_to_{name}"] for name in regimes.REGIMES
    ) == pytest.approx(1)
    assert (
        min(metrics[job, "n_passes"] for job in ("forecast_spread", "spread_regimes"))
        > 1
    )


def test_multivariate_outliers_are_flagged_as_anomalies(spark):
    rng = np.random.default_rng(4)
    latent_factor = rng.normal(size=600)
    spreads, moves_bp = (
        np.exp(0.5 * latent_factor + 0.05 * rng.normal(size=600)) * scale
        for scale in (0.2, 20)
    )
    rows = [
        ("a", BASE_EPOCH_S + 60 * m, spreads[m], moves_bp[m], 0.5 + 0.05 * rng.normal())
        for m in range(600)
    ]
    outlier_rows = [
        ("a", BASE_EPOCH_S - 60 * step, 0.4, 10.0, 0.5) for step in range(1, 9)
    ]
    outlier_rows.append(("a", BASE_EPOCH_S - 600, 0.2, 20.0, 0.0))
    unscorable_rows = [
        ("a", BASE_EPOCH_S - 6_000, 9.0, None, None),
        ("new", BASE_EPOCH_S, 0.2, 20.0, 0.5),
    ]
    constant_rows = [
        ("flat", BASE_EPOCH_S + 60 * minute, 0.1, 0.0, 0.0) for minute in range(20)
    ]
    schema = "book STRING, minute BIGINT, mean_spread DOUBLE, move_bp DOUBLE, update_rate DOUBLE"

    scored_df = anomalies.score_minutes(
        make_df(spark, [*rows, *outlier_rows, *unscorable_rows, *constant_rows], schema)
    )

    flagged = dict(
        collect_sorted(
            scored_df.filter("is_anomaly").select("minute_start", "most_unusual")
        )
    )
    assert flagged.keys() == {minute - BASE_EPOCH_S for _, minute, *_ in outlier_rows}
    assert flagged[-600] == "update_rate"
    assert scored_df.filter("score IS NULL").count() == len(unscorable_rows)


def test_forecast_and_alert_models_match_or_beat_baselines_on_sample_data(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    errors = forecast.evaluate_forecasts(learning.forecast_spread(spark, data_dir))
    assert errors["forecast"] < errors["previous"]

    thresholds_df = get_current_thresholds(read_table(spark, data_dir, "alert_rules"))
    examples_df = build_minute_examples(
        filter_valid_observations(read_table(spark, data_dir, "spread_books"))
    )
    _, test_df = split_train_test(
        alert_risk.with_alert_label(examples_df, thresholds_df),
        learning.TRAINING_CUTOFF,
    )
    baseline_df = test_df.select(
        "alerted", (F.col("highest") / F.col("threshold")).alias("probability")
    )
    model_auc = alert_risk.area_under_roc(learning.predict_alerts(spark, data_dir))
    assert model_auc >= alert_risk.area_under_roc(baseline_df) - 0.01
