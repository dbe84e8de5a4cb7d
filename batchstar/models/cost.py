"""Predict the cost of a stay from its hospital, disease and length."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.operators.batches import max_date_literal
from batchstar.reports.stays import latest_stays
from batchstar.runtime import materialise, materialise_with_metrics

# Longer stays almost always come from a mistyped year, and cost the same as an ordinary stay.
_MAX_PLAUSIBLE_STAY_DAYS = 180
# Regularisation strength, as a pseudo-count of zero-effect stays per hospital or disease.
_PRIOR_STAYS = 0.5

_CATEGORICAL_FEATURES = ["hospital_sk", "disease_sk"]
_STAY_LENGTH_FEATURES = ["log_days", "mistyped_length"]


def predict_costs(facts: DataFrame, test_days: int = 56) -> DataFrame:
    """Return `predicted_cost` for each stay with a non-negative length and a positive or null cost.

    Fits a ridge regression of log cost on hospital, disease and length of stay. The 'train' split
    contains billed stays last reported at least `test_days` before the latest batch. Newer billed
    stays are held out as 'test', and stays without a cost are 'unbilled'. Predictions are clipped
    to the range of the training labels, and default to 1 if there is no training data.

    Stays with identical features are pre-aggregated. This leaves the coefficients unchanged and
    keeps the solver's input from growing with the number of stays.
    """
    cost = F.col("treatment_cost")
    days = F.col("stay_days")
    is_recent = F.date_diff(max_date_literal(facts), "batch_date") < test_days
    is_plausible_length = days <= _MAX_PLAUSIBLE_STAY_DAYS
    output_columns = ["treatment_fact_id", "split", "treatment_cost"]
    stays = materialise(
        latest_stays(facts)
        .where((days >= 0) & (cost.isNull() | (cost > 0)))
        .withColumns(
            {
                "split": first_matching_label(
                    {"unbilled": cost.isNull(), "test": is_recent}, "train"
                ),
                "log_days": F.when(is_plausible_length, F.log1p(days)).otherwise(0.0),
                "mistyped_length": ~is_plausible_length,
            }
        )
        .select(*output_columns, *_CATEGORICAL_FEATURES, *_STAY_LENGTH_FEATURES)
    )
    train_df, train_stats = materialise_with_metrics(
        stays.where(F.col("split") == "train")
        .groupBy(*_CATEGORICAL_FEATURES, *_STAY_LENGTH_FEATURES)
        .agg(F.avg(F.log(cost)).alias("label"), F.count("*").alias("stays")),
        stays=F.sum("stays"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if not train_stats["stays"]:
        return stays.select(*output_columns, F.lit(1.0).alias("predicted_cost"))

    predictions = (
        _build_regression_pipeline(train_stats["stays"]).fit(train_df).transform(stays)
    )
    min_label = F.lit(train_stats["lowest"])
    max_label = F.lit(train_stats["highest"])
    log_cost = F.greatest(min_label, F.least("prediction", max_label))
    return predictions.select(*output_columns, F.exp(log_cost).alias("predicted_cost"))


def _build_regression_pipeline(n_train_stays: int) -> Pipeline:
    """Build the ridge pipeline. Unseen categories get the last index, which encodes as zeros."""
    index_columns = [f"{key}_index" for key in _CATEGORICAL_FEATURES]
    one_hot_columns = [f"{key}_indicator" for key in _CATEGORICAL_FEATURES]
    penalty = _PRIOR_STAYS / n_train_stays
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=[*one_hot_columns, *_STAY_LENGTH_FEATURES],
                outputCol="features",
            ),
            LinearRegression(
                weightCol="stays", regParam=penalty, standardization=False
            ),
        ]
    )
