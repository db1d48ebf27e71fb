"""Alert volumes, trends and score summaries for the monitoring page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alertsift.functions.times import GRANULARITIES, duration_ms, epoch_ms
from alertsift.operators import score_reports, trends
from alertsift.operators.delays import hourly_delays, with_delays
from alertsift.plans import inputs
from alertsift.plans.inputs import TimeBound
from alertsift.sources.catalog import FOREST_MODELS, SCORE_STORES


def alert_volume(
    spark: SparkSession,
    data_dir: str,
    units: Sequence[str] = GRANULARITIES,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Count alerts per minute, hour and day."""
    return trends.alert_volume(inputs.events(spark, data_dir, since, until), units)


def score_trend(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    units: Sequence[str] = GRANULARITIES,
    limit: int = 200,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return the mean and maximum risk score for the latest minute, hour and day buckets."""
    trend = trends.score_trends(
        inputs.read_scored_alerts(spark, data_dir, model, since, until), units
    )
    return trends.latest_buckets(trend, limit, ["granularity"])


def compare_model_trends(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Compare the hourly risk scores of the two forest models."""
    return trends.compare_trends(
        inputs.read_scored_alerts_by_model(
            spark, data_dir, FOREST_MODELS, "risk_score", since, until
        ),
        FOREST_MODELS,
    )


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by score store and stored risk bucket."""
    return score_reports.bucket_counts(
        inputs.read_scored_alerts_by_model(spark, data_dir, SCORE_STORES, "risk_bucket")
    )


def severity_breakdown(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Return each store's alert count and share in the four risk buckets, most severe first, for the severity chart."""
    scored_alerts = inputs.read_scored_alerts_by_model(
        spark, data_dir, SCORE_STORES, "risk_bucket", since, until
    )
    return score_reports.severity_breakdown(scored_alerts, SCORE_STORES)


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min and max of each store's scores, excluding scores whose alert no longer exists."""
    return score_reports.score_stats(
        inputs.read_scored_alerts_by_model(spark, data_dir, SCORE_STORES, "risk_score"),
        SCORE_STORES,
    )


def score_distribution(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Count each forest model's alerts per bucket, using the report cutoffs so the models are comparable."""
    return score_reports.score_distribution(
        inputs.read_scored_alerts_by_model(
            spark, data_dir, FOREST_MODELS, "risk_score", since, until
        )
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each score store overall and per stored bucket, without joining to alerts."""
    return score_reports.score_summary(
        inputs.read_combined_scores(spark, data_dir, SCORE_STORES), SCORE_STORES
    )


def scoring_delays(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    deadline: str = "1 hour",
) -> DataFrame:
    """Count on-time, late and unscored alerts per hour, given a scoring deadline."""
    alerts = inputs.alerts(spark, data_dir).selectExpr(
        "*", f"{epoch_ms('ts')} AS alert_ms"
    )
    score_exprs = f"{epoch_ms('scored_at')} AS score_ms", "true AS is_scored"
    joined_df = alerts.join(
        inputs.read_score_store(spark, data_dir, model).selectExpr("id", *score_exprs),
        "id",
        "left",
    )
    return hourly_delays(with_delays(joined_df, duration_ms(spark, deadline)))
