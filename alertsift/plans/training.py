"""Plans for training data preparation and model training, calibration and evaluation."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from alertsift.functions.text import parse_leading_integer
from alertsift.functions.times import utc_now
from alertsift.jobs import feed_model, registry, scoring, training
from alertsift.ml import calibration, preparation, splits, stages
from alertsift.ml.deployed import load_deployed
from alertsift.ml.forest import (
    BALANCED,
    WEIGHTED,
    ForestSettings,
    class_weights,
    train_forest,
)
from alertsift.ml.scoring import score_rows
from alertsift.ml.splits import TEST_FILTER, TRAIN_FILTER
from alertsift.ml.training_set import prepare_training
from alertsift.operators import evaluation
from alertsift.operators.alerts import (
    filter_valid_labels,
    with_model_scores,
    with_labels,
)
from alertsift.operators.bursts import FOREST_FEATURES, alert_features
from alertsift.operators.features import rule_features, service_feature_exprs
from alertsift.operators.groups import union_with_tag
from alertsift.plans import inputs
from alertsift.session import run_concurrently
from alertsift.sources.catalog import FOREST_MODELS
from alertsift.sources.scratch import truncate_lineage, new_scratch_path
from alertsift.sources.warehouse import Warehouse

IMPUTED_NUMBERS = ("rule_level", "rule_firedtimes", "src_port", "dst_port")
IMPUTED_CATEGORIES = (
    "rule_description",
    "srcip",
    "dstip",
    "proto",
    "agent_name",
    "decoder_name",
)
ENCODED_CATEGORIES = ("rule_description", "srcip", "proto", "agent_name")


def training_set_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature table with the most recent 20% held out for testing."""
    split_df = splits.time_split(inputs.read_labelled_features(spark, data_dir))
    return split_df.selectExpr("id", "ts", "split", "is_important", *FOREST_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of each class, for data with unreliable timestamps."""
    return splits.stratified_split(
        inputs.read_labelled_events(spark, data_dir).select("id", "is_important")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled alerts to five folds with equal class proportions."""
    return splits.stratified_folds(
        inputs.read_labelled_events(spark, data_dir).select("id", "is_important")
    )


def fit_imputer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save an imputation value for each raw column, and count its missing values."""
    port_exprs = (
        f"{parse_leading_integer('srcport')} AS src_port",
        f"{parse_leading_integer('dstport')} AS dst_port",
    )
    columns = (*IMPUTED_NUMBERS, *IMPUTED_CATEGORIES)
    split_df = splits.time_split(inputs.read_labelled_events(spark, data_dir))
    features_df = truncate_lineage(
        split_df.selectExpr("*", *port_exprs).selectExpr("split", *columns)
    )
    fill_values = preparation.fit_fills(
        features_df.where(TRAIN_FILTER), IMPUTED_NUMBERS, IMPUTED_CATEGORIES
    )
    report = preparation.missing_counts(features_df, columns).join(
        broadcast(fill_values), "feature", "left"
    )
    saved = (
        Warehouse(spark, out or new_scratch_path(spark, "imputer"))
        .table("fills", ["feature"])
        .replace(report)
    )
    return saved.rows.select(
        "feature", "fill_number", "fill_text", "missing_train", "missing_test"
    )


def encode_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save vocabularies for the categorical columns, and use them to encode every labelled alert."""
    warehouse = Warehouse(spark, out or new_scratch_path(spark, "encoder"))
    split_df = splits.time_split(inputs.read_labelled_events(spark, data_dir))
    features_df = truncate_lineage(split_df.select("id", "split", *ENCODED_CATEGORIES))
    train_df = features_df.where(TRAIN_FILTER)
    fill_values, vocabulary = run_concurrently(
        spark,
        lambda: warehouse.table("fills", ["feature"]).replace(
            preparation.fit_fills(train_df, (), ENCODED_CATEGORIES)
        ),
        lambda: warehouse.table("vocabulary", ["feature", "value"]).replace(
            preparation.fit_vocabulary(train_df, ENCODED_CATEGORIES)
        ),
    )
    imputed_df = preparation.impute(
        features_df, preparation.fill_values(fill_values.rows)
    )
    encoded_df = preparation.encode(imputed_df, vocabulary.rows, ENCODED_CATEGORIES)
    return encoded_df.selectExpr(
        "id", "split", *(f"{name} AS {name}_code" for name in ENCODED_CATEGORIES)
    )


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, settings: ForestSettings, out: str | None
) -> tuple[DataFrame, tuple[int, int]]:
    """Train and save a forest, and return the held-out alerts with ``probability`` and the training class sizes."""
    split_df = truncate_lineage(training_set_time_split(spark, data_dir))
    training_set = prepare_training(split_df.where(TRAIN_FILTER), FOREST_FEATURES)
    forest = train_forest(
        training_set, settings, out or new_scratch_path(spark, "forest")
    )
    return (
        score_rows(split_df.where(TEST_FILTER), forest, output="probability"),
        training_set.class_sizes,
    )


def train_weighted_forest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the class-weighted forest, and score the held-out alerts."""
    predictions, class_sizes = _train_and_score_holdout(spark, data_dir, WEIGHTED, out)
    weight = lit(class_weights(class_sizes)).cast("array<double>")[col("is_important")]
    return predictions.select(
        "id", "is_important", weight.alias("class_weight"), "probability"
    )


def train_balanced_forest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the balanced forest, and score the held-out alerts."""
    predictions, class_sizes = _train_and_score_holdout(spark, data_dir, BALANCED, out)
    return predictions.selectExpr(
        "id", "is_important", f"{min(class_sizes)}L AS rows_per_class", "probability"
    )


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both forests and record their feature importances."""
    warehouse = Warehouse.fresh(spark)
    training_set = prepare_training(
        training_set_time_split(spark, data_dir).where(TRAIN_FILTER), FOREST_FEATURES
    )
    tasks = {
        name: partial(
            train_forest,
            training_set,
            settings,
            registry.new_model_folder(warehouse, name),
        )
        for name, settings in training.DEFAULT_FORESTS.items()
    }
    return registry.record_importances(
        warehouse, dict(zip(tasks, run_concurrently(spark, *tasks.values()))), utc_now()
    )


def cross_validate_forests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cross-validate both forests on five stratified folds, and return the per-fold metrics, also exported as CSV."""
    labelled_df = inputs.read_labelled_features(spark, data_dir)
    return training.cross_validate(
        labelled_df, FOREST_FEATURES, out or new_scratch_path(spark, "cross-validation")
    )


def train_evaluate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline and return every alert's calibrated score from both new forests."""
    features = inputs.read_forest_features(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return training.train_and_publish(
        Warehouse.fresh(spark, data_dir), features, labels
    ).scores


def train_then_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide model on all training rows, reload it for the feed, and score held-out and new alerts."""
    warehouse = Warehouse.fresh(spark, data_dir)
    test_scores = feed_model.train_wide_model(warehouse)
    feed_scores = feed_model.score_feed(warehouse, inputs.feed(spark, data_dir)).rows
    threshold = (
        lit(registry.get_latest_threshold(warehouse, feed_model.WIDE, None))
        .cast("double")
        .alias("best_thr")
    )
    scored_df = union_with_tag({"test": test_scores, "new": feed_scores}, "split")
    return scored_df.select(
        "id", "split", "is_important", "risk_score", threshold, "risk_bucket"
    )


def train_stacked_pipeline(
    spark: SparkSession, data_dir: str, trees: int = 100, out: str | None = None
) -> DataFrame:
    """Fit, save and reload a Spark ML pipeline with an anomaly score as a forest feature, and score held-out alerts."""
    features = alert_features(inputs.events(spark, data_dir), service_feature_exprs())
    split_df = splits.time_split(
        truncate_lineage(with_labels(features, inputs.labels(spark, data_dir)))
    )
    feature_cols = splits.feature_names(split_df)
    model_path = out or new_scratch_path(spark, "pipeline")
    pipeline_stages = [
        stages.GapFiller(inputCols=feature_cols),
        stages.OrdinalEncoder(
            inputCols=[
                name
                for name, dtype in split_df.select(feature_cols).dtypes
                if dtype == "string"
            ]
        ),
        stages.AnomalyScorer(inputCols=FOREST_FEATURES),
        stages.ForestClassifier(
            inputCols=[*feature_cols, "anomaly_score"],
            labelCol="is_important",
            numTrees=trees,
        ),
    ]
    Pipeline(stages=pipeline_stages).fit(split_df.where(TRAIN_FILTER)).save(model_path)
    predictions = PipelineModel.load(model_path).transform(split_df.where(TEST_FILTER))
    return predictions.select(
        "id",
        "is_important",
        "anomaly_score",
        vector_to_array("probability")[1].alias("probability"),
    )


def anomaly_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store an unsupervised anomaly score for each alert."""
    return scoring.score_anomalies(
        Warehouse.fresh(spark),
        rule_features(inputs.read_repartitioned_events(spark, data_dir)),
    ).rows


def _fit_and_save_calibrators(
    spark: SparkSession, data_dir: str, method: str, out: str | None
) -> tuple[DataFrame, dict]:
    predictions = with_model_scores(
        filter_valid_labels(inputs.labels(spark, data_dir)),
        inputs.read_score_stores(spark, data_dir, FOREST_MODELS),
    )
    counts = truncate_lineage(evaluation.score_counts(predictions))
    calibrators = calibration.fit_calibrators(counts, method)
    calibration.save_calibrators(
        spark, out or new_scratch_path(spark, method), calibrators
    )
    return counts, calibrators


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator per forest, and return the attack rate it gives each distinct score."""
    counts, calibrators = _fit_and_save_calibrators(spark, data_dir, "isotonic", out)
    model_exprs = [
        when(col("model") == model, calibrator("risk_score"))
        for model, calibrator in calibrators.items()
    ]
    return counts.withColumn("calibrated", coalesce(*model_exprs, expr("double(NULL)")))


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a sigmoid calibrator per forest that maps stored scores to attack probabilities."""
    return calibration.sigmoid_report(
        *_fit_and_save_calibrators(spark, data_dir, "sigmoid", out), FOREST_MODELS
    )


def _load_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.load_holdout_features(
        inputs.events(spark, data_dir), inputs.labels(spark, data_dir)
    )


def holdout_calibration_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the deployed forests' scores with attack rates on held-out alerts, and export the report as CSV."""
    models = load_deployed(spark, data_dir, *FOREST_MODELS)
    predictions = training.predict_labelled(
        _load_holdout_features(spark, data_dir), models
    )
    return training.export_reliability(
        predictions, FOREST_MODELS, out or new_scratch_path(spark, "reliability")
    )


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed forests' confusion matrices and per-class metrics on held-out alerts."""
    models = load_deployed(spark, data_dir, *FOREST_MODELS)
    predictions = training.predict_labelled(
        _load_holdout_features(spark, data_dir), models
    )
    return evaluation.classification_report(
        evaluation.confusion_counts(
            predictions, training.get_decision_thresholds(models)
        )
    )


def record_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both forests' stored scores on held-out alerts and record the metrics."""
    return training.evaluate_stored_scores(Warehouse.fresh(spark, data_dir))
