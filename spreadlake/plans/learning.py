"""Model training and inference.

Evaluation metrics and fitted parameters are appended to the `reports` table, which defaults to the shared folder.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spreadlake.models import alert_risk, anomalies, forecast, regimes, tiers
from spreadlake.models.history import build_minute_examples, split_train_test
from spreadlake.operators.alerts import get_current_thresholds
from spreadlake.operators.quotes import filter_valid_observations, build_quote_series
from spreadlake.operators.ranks import compute_minute_levels
from spreadlake.session import pin
from spreadlake.sinks.reports import write_report
from spreadlake.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 1, 2, tzinfo=UTC)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_observations(read_table(spark, data_dir, "spread_books"))


def forecast_spread(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Train on data before `cutoff`, then forecast the median spread for each later minute."""
    train_df, test_df = split_train_test(
        pin(build_minute_examples(_read_observations(spark, data_dir))), cutoff
    )
    model = forecast.SpreadForecaster.fit(train_df)
    forecasts_df = model.predict(test_df)
    metrics = {
        f"{name}_error": error
        for name, error in forecast.evaluate_forecasts(forecasts_df).items()
    }
    write_report(
        spark, "forecast_spread", metrics | {"n_passes": model.n_passes}, reports
    )
    return forecasts_df


def predict_alerts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Train on data before `cutoff`, then predict the alert probability for each later minute."""
    thresholds_df = get_current_thresholds(read_table(spark, data_dir, "alert_rules"))
    labeled_df = alert_risk.with_alert_label(
        build_minute_examples(_read_observations(spark, data_dir)), thresholds_df
    )
    train_df, test_df = split_train_test(pin(labeled_df), cutoff)
    model = alert_risk.AlertRiskModel.fit(train_df)
    predictions_df = model.predict(test_df)
    metrics = {
        "area_under_roc": alert_risk.area_under_roc(predictions_df),
        "converged": float(model.converged),
    }
    write_report(spark, "predict_alerts", metrics, reports)
    return predictions_df


def cluster_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into four liquidity tiers by their typical and stressed spreads."""
    return tiers.compute_liquidity_tiers(_read_observations(spark, data_dir))


def spread_regimes(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Fit calm, wide and stressed regimes and their transition probabilities, then label every minute."""
    sequences_df = pin(
        regimes.build_daily_sequences(
            pin(compute_minute_levels(_read_observations(spark, data_dir)))
        )
    )
    model = regimes.RegimeModel.fit(sequences_df)
    transition_names = (
        f"{source}_to_{target}"
        for source in regimes.REGIMES
        for target in regimes.REGIMES
    )
    transition_probs = dict(zip(transition_names, model.transitions.ravel().tolist()))
    write_report(
        spark,
        "spread_regimes",
        transition_probs | {"n_passes": model.n_passes},
        reports,
    )
    return model.label(sequences_df)


def learned_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-book baseline of spread, price moves and update rate, then score each minute for anomalies."""
    series_df = build_quote_series(read_table(spark, data_dir, "spread_books"))
    return anomalies.score_minutes(pin(anomalies.compute_minute_features(series_df)))
