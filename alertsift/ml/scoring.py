"""Model-agnostic batch scoring, including feature alignment and missing-value imputation."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from alertsift.functions.text import parse_decimal, double, quoted
from alertsift.operators.quantiles import exact_quantiles
from alertsift.operators.skew import lookup_join
from alertsift.sources.scratch import truncate_lineage


class Model(Protocol):
    """The model interface required by the scoring jobs."""

    location: str
    features: Sequence[str]
    categories: Collection[str]
    threshold: float | None

    def transform(
        self, df: DataFrame, input_exprs: Sequence[str], output: str
    ) -> DataFrame:
        """Add the score as the ``output`` column.

        ``input_exprs`` has one SQL expression per feature: a string for ``categories``, otherwise a double. Missing
        values are null.
        """


@dataclass(frozen=True)
class ImputationPolicy:
    """Replacement values for missing or invalid inputs. ``None`` defers to the model."""

    missing: float | None = None
    by_feature: Mapping[str, float] = field(default_factory=dict)
    infinity: float | None = None
    missing_category: str | None = None
    require_columns: bool = False


MODEL_DEFAULT_IMPUTATION = ImputationPolicy()
ZERO_IMPUTATION = ImputationPolicy(missing=0, infinity=0)
STRICT_ZERO_IMPUTATION = ImputationPolicy(missing=0, require_columns=True)
# A UUID generated in this run is not in any model's vocabulary, so it is treated as an unseen category.
ZERO_AND_UNSEEN_IMPUTATION = ImputationPolicy(
    missing=0, missing_category=uuid.uuid4().hex, require_columns=True
)
SENTINEL_IMPUTATION = ImputationPolicy(missing=-1, infinity=1e9)
ANOMALY_IMPUTATION = ImputationPolicy(
    missing=0, by_feature={"dst_port": -1}, require_columns=True
)
_MEDIAN_BASE_IMPUTATION = ImputationPolicy(
    0,
    {"srcip_int": -1, "dstip_int": -1},
    missing_category="missing",
    require_columns=True,
)


def fit_median_imputation(df: DataFrame, model: Model) -> ImputationPolicy:
    """Build a policy that imputes numeric features with their medians in the data being scored.

    IP addresses have no meaningful median and are imputed with -1.
    """
    _require_columns(df, model.features)
    median_cols = [
        name
        for name in model.features
        if name not in model.categories
        and name not in _MEDIAN_BASE_IMPUTATION.by_feature
    ]
    if not median_cols:
        return _MEDIAN_BASE_IMPUTATION
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(model_input_exprs(df, median_cols))})) AS (place, value)"
    )
    quantile_rows = exact_quantiles(values_df, "value", [0.5], ["place"]).collect()
    medians = {median_cols[row.place]: row.quantiles[0] for row in quantile_rows}
    return replace(
        _MEDIAN_BASE_IMPUTATION,
        by_feature={**_MEDIAN_BASE_IMPUTATION.by_feature, **medians},
    )


def _require_columns(df: DataFrame, features: Sequence[str]) -> None:
    if missing_cols := [name for name in features if name not in df.columns]:
        raise ValueError(
            f"the table lacks the model's inputs: {', '.join(missing_cols)}"
        )


def model_input_exprs(
    df: DataFrame,
    features: Sequence[str],
    categories: Collection[str] = (),
    gaps: ImputationPolicy = MODEL_DEFAULT_IMPUTATION,
) -> list[str]:
    """Return SQL that casts and imputes each feature, in model order. The source columns are not modified."""
    if gaps.require_columns:
        _require_columns(df, features)
    dtypes = dict(df.dtypes)

    def categorical_expr(name: str) -> str:
        expr = f"string(`{name}`)" if name in dtypes else "string(NULL)"
        return (
            expr
            if gaps.missing_category is None
            else f"coalesce({expr}, {quoted(gaps.missing_category)})"
        )

    def numeric_expr(name: str) -> str:
        expr = f"double(`{name}`)" if name in dtypes else "double(NULL)"
        if dtypes.get(name) == "string":
            expr = parse_decimal(f"`{name}`")
        elif dtypes.get(name) in ("float", "double"):
            if gaps.infinity is not None:
                expr = f"if(abs({expr}) = double('inf'), sign({expr}) * {double(gaps.infinity)}, {expr})"
            expr = f"nanvl({expr}, NULL)"
        fill_value = gaps.by_feature.get(name, gaps.missing)
        return expr if fill_value is None else f"coalesce({expr}, {double(fill_value)})"

    return [
        categorical_expr(name) if name in categories else numeric_expr(name)
        for name in features
    ]


def score_rows(
    df: DataFrame,
    model: Model,
    gaps: ImputationPolicy = MODEL_DEFAULT_IMPUTATION,
    output: str = "risk_score",
) -> DataFrame:
    """Add the model's score to every row."""
    return model.transform(
        df, model_input_exprs(df, model.features, model.categories, gaps), output
    )


def score_distinct_vectors(
    df: DataFrame,
    input_exprs: Mapping[str, str],
    score_fn: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    """Score each distinct feature vector once and join the scores back, since alert bursts produce many duplicates.

    ``score_fn`` receives the struct column ``inputs`` and returns it with a ``score`` column. ``df`` is read twice.
    """
    fields = ", ".join(f"{sql} AS `{name}`" for name, sql in input_exprs.items())
    keyed_df = df.selectExpr("*", f"struct({fields}) AS _inputs")
    scores_df = truncate_lineage(
        score_fn(keyed_df.selectExpr("_inputs AS inputs").distinct()).toDF(
            "_inputs", "_score"
        )
    )
    return (
        lookup_join(keyed_df, scores_df, "_inputs")
        .withColumn(output, col("_score"))
        .drop("_inputs", "_score")
    )


@dataclass(frozen=True)
class SparkMLModel:
    """A ``Model`` adapter for any ``pyspark.ml`` classifier that reads ``features`` and outputs ``probability``."""

    classifier: Transformer
    features: Sequence[str]
    location: str = ""
    threshold: float | None = None
    categories: Collection[str] = field(default=(), init=False)

    def transform(
        self, df: DataFrame, input_exprs: Sequence[str], output: str
    ) -> DataFrame:
        feature_array = F.expr(
            f"array({', '.join(f"coalesce({sql}, double('nan'))" for sql in input_exprs)})"
        )
        assembled_df = df.select(
            struct("*").alias("_row"), array_to_vector(feature_array).alias("features")
        )
        scored_df = self.classifier.transform(assembled_df).select(
            "_row.*", vector_to_array("probability")[1].alias("_score")
        )
        return scored_df.withColumn(
            output, F.expr("least(greatest(_score, 0D), 1D)")
        ).drop("_score")
