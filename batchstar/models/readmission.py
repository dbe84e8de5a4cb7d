"""Predict the risk of readmission within 30 days of discharge."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.functions.labels import first_matching_label
from batchstar.functions.measures import sum_if
from batchstar.operators.batches import max_date_literal
from batchstar.operators.skew import join_aggregate, salted_join
from batchstar.reports.journeys import (
    READMISSION_WINDOW,
    DayWindow,
    with_admission_counts,
)
from batchstar.reports.population import PLAUSIBLE_AGES
from batchstar.reports.stays import dated_stays
from batchstar.runtime import materialise, materialise_with_metrics

_HISTORY_WINDOWS = {
    "last_month": DayWindow("admission_date", -30, -1),
    "last_quarter": DayWindow("admission_date", -91, -1),
    "last_year": DayWindow("admission_date", -365, -1),
}
# Cap on prior admissions. Higher counts add no signal and mostly come from placeholder ids.
_MANY_ADMISSIONS = 8
# Smoothing weight: at this many stays, a disease's readmission rate and the base rate weigh equally.
_CREDIBLE_STAYS = 100
# The precision of the normal prior on each standardised coefficient.
_PRIOR_PRECISION = 1.0

_FEATURES = ["decade", "is_male", "length_class", *_HISTORY_WINDOWS]


def predict_readmissions(
    facts: DataFrame,
    dates: DataFrame,
    patients: DataFrame,
    train_after_days: int = 150,
    test_after_days: int = 60,
) -> DataFrame:
    """Return each stay's `readmitted` label and its predicted `risk` as of discharge.

    A logistic regression is trained on stays discharged more than `train_after_days` before the
    latest batch (split 'train'). Other stays discharged more than `test_after_days` before it are
    held out as 'test'. For the rest ('recent'), a readmission may not have happened or been reported
    yet. Features come from the stay, its patient version and prior admissions, never later ones.

    All features have low cardinality, so the model is fitted on stay counts grouped by label and
    features. That table stays small as the number of stays grows.
    """
    days_since_discharge = F.date_diff(max_date_literal(facts), "discharge_date")
    splits = {
        "train": days_since_discharge > train_after_days,
        "test": days_since_discharge > test_after_days,
    }
    output_columns = ["treatment_fact_id", "split", "readmitted"]
    examples = materialise(
        _build_labelled_examples(facts, dates, patients)
        .withColumn("split", first_matching_label(splits, "recent"))
        .select(*output_columns, "disease_sk", *_FEATURES)
    )
    stay_count = F.coalesce(F.sum("count"), F.lit(0))
    readmission_count = sum_if(F.col("readmitted"), "count")
    train_df = examples.where(F.col("split") == "train")
    grouped_counts, metrics = materialise_with_metrics(
        train_df.groupBy("readmitted", "disease_sk", *_FEATURES).count(),
        stays=stay_count,
        returns=readmission_count,
    )
    base_rate = (metrics["returns"] + 1) / (metrics["stays"] + 2)
    if metrics["returns"] in (0, metrics["stays"]):
        return examples.select(*output_columns, F.lit(base_rate).alias("risk"))

    smoothed_rate = (readmission_count + _CREDIBLE_STAYS * base_rate) / (
        stay_count + _CREDIBLE_STAYS
    )
    disease_rates = grouped_counts.groupBy("disease_sk").agg(
        smoothed_rate.alias("disease_rate")
    )

    def with_disease_log_odds(df: DataFrame) -> DataFrame:
        rate = F.coalesce("disease_rate", F.lit(base_rate))
        joined_df = join_aggregate(df, disease_rates, ["disease_sk"], "left")
        return joined_df.withColumn("disease_log_odds", F.log(rate / (1 - rate)))

    risk = _fit_logistic_regression(
        with_disease_log_odds(grouped_counts),
        ["disease_log_odds", *_FEATURES],
        metrics["stays"],
    )
    return with_disease_log_odds(examples).select(*output_columns, risk.alias("risk"))


def _build_labelled_examples(
    facts: DataFrame, dates: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return every dated stay with its features and `readmitted` label."""
    stays = with_admission_counts(
        dated_stays(facts, dates), {"returns": READMISSION_WINDOW, **_HISTORY_WINDOWS}
    )
    demographics = patients.select("patient_sk", "age", "gender")
    age = F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age")).otherwise(50)
    return salted_join(
        stays, demographics, ["patient_sk"], "left", drawn_from=facts
    ).withColumns(
        {
            "readmitted": F.col("returns") > 0,
            "decade": F.floor(age / 10),
            "is_male": F.col("gender").eqNullSafe("M"),
            "length_class": F.floor(
                F.log2(F.date_diff("discharge_date", "admission_date") + 1)
            ),
            **{
                window_name: F.least(window_name, F.lit(_MANY_ADMISSIONS))
                for window_name in _HISTORY_WINDOWS
            },
        }
    )


def _fit_logistic_regression(
    grouped_counts: DataFrame, features: list[str], train_count: int
) -> Column:
    """Fit the model and return a scoring expression, so executors do not need the model."""
    feature_columns = [F.col(name).cast("double") for name in features]
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_PRECISION / train_count,
        tol=1e-3,
    )
    model = regression.fit(
        materialise(
            grouped_counts.select(
                F.col("readmitted").cast("double").alias("label"),
                array_to_vector(F.array(*feature_columns)).alias("features"),
                "count",
            )
        )
    )
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, feature_columns)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
