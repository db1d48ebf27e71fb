"""Impurity-based feature importances for a trained forest."""

from pyspark.sql import DataFrame

from alertsift.ml.forest import Forest
from alertsift.sources.scratch import create_literal_df


def feature_importances(forest: Forest) -> DataFrame:
    """Return each ``feature``'s normalized impurity decrease, averaged over the trees with a nonzero total decrease."""
    decrease_df = forest.trees().selectExpr(
        "decrease", "aggregate(decrease, 0D, (a, b) -> a + b) AS whole"
    )
    nonzero_df = decrease_df.where("whole > 0")
    normalized_df = nonzero_df.selectExpr(
        "posexplode(transform(decrease, part -> part / whole)) AS (place, share)"
    )
    feature_totals = dict(normalized_df.groupBy("place").sum("share").collect())
    grand_total = sum(feature_totals.values()) or 1.0
    rows = [
        (name, feature_totals.get(i, 0.0) / grand_total)
        for i, name in enumerate(forest.features)
    ]
    return create_literal_df(forest.spark, rows, "feature string, importance double")
