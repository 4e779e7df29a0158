"""Shared model utilities: feature engineering, training, persistence and holdout evaluation."""

import logging
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR_MS, local_time_of_day
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import ResultTable, VersionedTable
from tillstream.sources.workspace import materialize

log = logging.getLogger(__name__)

# 2024-03-09T00:00:00Z. Models are trained on events before this time and evaluated on the rest.
DEFAULT_HOLDOUT_FROM_MS = 1_709_942_400_000

_HASHED_FEATURES = 2**12
_STEPS_PER_RAMP = 4
_SCORE_BINS = 10_000


def ramp_features(
    prefix: str, value: Column, knots: Iterable[float]
) -> dict[str, Column]:
    """Build piecewise-linear basis features with breakpoints at `knots`.

    Each feature is clamped to [0, 1] and quantized between two adjacent knots, so an outlier weighs
    no more than the last knot and the number of distinct feature rows is bounded.
    """

    def build_ramp(low: float, high: float) -> Column:
        clamped = F.greatest(
            F.least((value - low) / (high - low), F.lit(1.0)), F.lit(0.0)
        )
        return F.rint(clamped * _STEPS_PER_RAMP) / _STEPS_PER_RAMP

    return {
        f"{prefix}_{index}": build_ramp(*bounds)
        for index, bounds in enumerate(pairwise(knots))
    }


def amount_ramp_features(amount_col: str) -> dict[str, Column]:
    return ramp_features("amount", F.log1p(amount_col), (0, 5, 7, 8, 9, 10, 12))


def time_of_day_bucket(
    time_col: str, time_zone: str, bucket_ms: int = HOUR_MS
) -> Column:
    """Bucket a timestamp by local time of day, as a categorical feature."""
    return F.floor(local_time_of_day(F.col(time_col), time_zone) / bucket_ms).cast(
        "string"
    )


def categorical_features(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def save_model(model: PipelineModel, folder: Location) -> None:
    """Save a model as the next version in `folder/model`."""
    model_table = VersionedTable(folder / "model")
    model.save(model_table.folder_of(model_table.next_version()).path)


def load_model(folder: Location) -> PipelineModel:
    """Load the latest model version from `folder/model`."""
    model_table = VersionedTable(folder / "model")
    return PipelineModel.load(model_table.folder_of(model_table.versions()[-1]).path)


def fit_and_predict(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Mapping[str, Column],
    build_estimator: Callable[[int], Estimator],
    folder: Location,
) -> DataFrame | None:
    """Fit, save and reload a model, then score `holdout_df`. Return None if `train_df` is empty.

    Training rows with identical features and `label` are aggregated into one weighted row, so the
    events are scanned once and the solver iterates over far less data. String features are hashed:
    no vocabulary is collected, and null or unseen values need no special handling.
    `build_estimator` creates the estimator given the number of training rows.
    """
    feature_exprs = {f"feature_{name}": expr for name, expr in features.items()}
    grouped = train_df.withColumns(feature_exprs).groupBy(*feature_exprs, "label")
    weighted_df = materialize(grouped.agg(F.count("*").alias("weight")))
    [num_rows] = weighted_df.agg(F.sum("weight")).first()
    if not num_rows:
        log.warning("Nothing to learn from; no model is stored in %s", folder)
        return None
    hasher = FeatureHasher(
        inputCols=[*feature_exprs], outputCol="features", numFeatures=_HASHED_FEATURES
    )
    save_model(
        Pipeline(stages=[hasher, build_estimator(num_rows).setWeightCol("weight")]).fit(
            weighted_df
        ),
        folder,
    )
    return load_model(folder).transform(holdout_df.withColumns(feature_exprs))


def with_probability(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    output_col: str,
    folder: Location,
) -> DataFrame:
    """Fit a logistic regression and add its positive-class probability to `holdout_df`."""

    def build_estimator(num_rows: int) -> Estimator:
        # A fixed prior on the weights regularizes rare categories and weakens as the data grows.
        return LogisticRegression(
            family="binomial", regParam=3 / num_rows, standardization=False, maxIter=20
        )

    labelled_df = train_df.withColumn("label", F.col(label_col).cast("double"))
    scored_df = fit_and_predict(
        labelled_df, holdout_df, features, build_estimator, folder
    )
    if scored_df is None:
        return holdout_df.withColumn(output_col, F.lit(0.5))
    return scored_df.select(
        *holdout_df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def compute_roc_auc(
    scored_df: DataFrame, label_col: str, score_cols: list[str]
) -> DataFrame:
    """Compute ROC AUC over the labelled rows for each score column, with scores in [0, 1].

    All scores are evaluated in one pass, using 10,000-bin histograms to avoid a full sort.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_window = Window.partitionBy("score_name").orderBy("bin")
    negatives_below = F.sum(negatives).over(cumulative_window) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scored_df.unpivot([label_col], score_cols, "score_name", "score")
        .groupBy("score_name", F.round(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
        .groupBy("score_name")
        .agg(
            F.sum(positives).alias("positive_rows"),
            F.sum(negatives).alias("negative_rows"),
            F.try_divide(F.sum("wins"), total_pairs).alias("roc_area"),
        )
    )


def report_metrics(metrics: DataFrame, folder: Location) -> None:
    """Write a small DataFrame of holdout metrics to `folder/quality` and log each row."""
    for row in ResultTable(folder / "quality").replace(metrics).collect():
        log.info("Held-out quality of %s: %s", folder, row.asDict())
