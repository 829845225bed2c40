"""Churn risk models: a churn probability per account-month, and a weight for each rule-based signal."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook import policy
from arrbook.functions import signals
from arrbook.functions.months import month_number
from arrbook.functions.numbers import safe_divide
from arrbook.operators.facts import account_month_window
from arrbook.operators.risk import with_churn_label

# The last nine months are scored. Training data ends one churn horizon earlier to prevent leakage: no
# training label depends on events after the first scored month.
SCORED_MONTHS = 9

_REGULARIZATION = 1e-4


def churn_examples(account_months: DataFrame, latest_month: Column) -> DataFrame:
    """Return active, paying account-months with their label, ``age`` in months and feature values.

    Features use only the account's rows up to the example's month.
    """
    labelled = with_churn_label(
        account_months.withColumn("values", F.array(*_features())), latest_month
    )
    age = month_number(latest_month) - F.col("month_no")
    return labelled.select(
        "metric_month", "account_id", "churned", age.alias("age"), "values"
    )


def train_churn_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the examples up to the training cutoff and save it to ``model_path``."""
    training = examples.where(
        F.col("age") >= SCORED_MONTHS - 1 + policy.CHURN_HORIZON_MONTHS
    )
    # Add-one smoothing: one all-zero example per class keeps the fit well defined when there is little history.
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("int").alias("churned"),
        F.array_repeat(F.lit(0.0), len(_features())).alias("values"),
    )
    smoothed = training.select(*pseudo_examples.columns).unionByName(pseudo_examples)
    estimator = LogisticRegression(
        labelCol="churned", regParam=_REGULARIZATION, tol=1e-4
    )
    estimator.fit(
        smoothed.withColumn("features", array_to_vector("values"))
    ).write().overwrite().save(model_path)


def predict_churn(examples: DataFrame, model_path: str) -> DataFrame:
    """Score the recent examples with the saved model."""
    recent = examples.where(F.col("age") < SCORED_MONTHS).withColumn(
        "features", array_to_vector("values")
    )
    scored = LogisticRegressionModel.load(model_path).transform(recent)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "metric_month", "account_id", "churned", probability.alias("churn_probability")
    )


def churn_signal_weights(account_months: DataFrame, latest_month: Column) -> DataFrame:
    """Return the odds ratio of each binary signal in a logistic regression with a unit ridge penalty.

    Six signals give at most 64 combinations. Spark aggregates the example and churn counts per combination,
    which are sufficient statistics for an exact fit on the driver.
    """
    conditions = {
        "seat_loss": signals.seats_lost() > 0,
        "renewal_soon": signals.renews_soon(),
        **signals.warning_signals(),
        "intercept": F.lit(True),
    }
    signal_names = list(conditions)
    combinations = (
        with_churn_label(account_months, latest_month)
        .groupBy(
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in conditions.items()
            )
        )
        .agg(
            F.count("churned").alias("examples"),
            F.count_if(F.col("churned") == 1).alias("churned"),
        )
    )
    counts = pd.DataFrame(
        combinations.collect(), columns=combinations.columns, dtype="int64"
    )
    flags = counts[signal_names].to_numpy()
    example_counts = counts["examples"].to_numpy()
    weights = _fit_ridge_logistic(flags, example_counts, counts["churned"].to_numpy())
    result = {
        "signal_name": signal_names,
        "flagged_rows": example_counts @ flags,
        "odds_ratio": np.exp(weights),
    }
    return account_months.sparkSession.createDataFrame(pa.table(result))


def _fit_ridge_logistic(
    flags: np.ndarray, example_counts: np.ndarray, churn_counts: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method. Steps are clipped to norm 1, as a full step can overshoot far from the optimum."""
    weights = np.zeros(flags.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-flags @ weights))
        gradient = flags.T @ (churn_counts - example_counts * probs) - weights
        hessian = (flags.T * (example_counts * probs * (1 - probs))) @ flags + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.linalg.norm(step)
        weights += step / max(step_norm, 1)
        if step_norm < 1e-9:
            break
    return weights


def _features() -> list[Column]:
    """Build the features as non-null doubles. Health metrics are clamped because sources have out-of-range values."""
    adoption = F.col("feature_adoption_pct").cast("double")
    health_metrics = [
        _clamp(safe_divide("active_seats", "seats_purchased"), 0, 1.2),
        F.when(adoption.between(0, 1), adoption),
        _clamp(F.col("csat_score").cast("double") / 100, 0, 1),
    ]
    features = []
    for current in health_metrics:
        previous = F.lag(current).over(account_month_window())
        features += [
            F.coalesce(current, previous),
            previous - current,
            F.coalesce(current, previous).isNull(),
        ]
    features += [
        F.col("renewal_due_in_days").between(0, policy.RENEWAL_SOON_DAYS),
        F.log1p(F.greatest("support_tickets", F.lit(0))),
        F.log1p(F.greatest("seats_purchased", F.lit(0))),
        F.log1p(F.greatest("arr_usd", F.lit(0))),
        _clamp(safe_divide(signals.seats_lost(), "prior_active_seats"), 0, 1),
        F.col("arr_usd") < F.col("prior_arr_usd"),
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
