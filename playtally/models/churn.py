"""Predict the probability that a listener has no plays in the coming week.

A logistic regression is trained on churn labels from the last week before the cutoff and features
from the activity before that week. It then scores listeners on their activity up to the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.operators.counting import count_by_keys
from playtally.plays import with_listen_date
from playtally.workspace import materialize

HORIZON = timedelta(days=7)
_HALF_LIVES_DAYS = (3, 14)


def _build_labeled_examples(daily_plays: DataFrame, cutoff: date) -> DataFrame:
    """Build pre-cutoff `features` and a `churned` label for each listener seen before `cutoff`."""
    age_days = datediff(lit(cutoff.isoformat()).cast("date"), "listen_date")
    past_age_days = when(age_days > 0, age_days)
    features = [
        F.min(past_age_days),
        F.max(past_age_days),
        count(past_age_days),
        F.sum(when(age_days > 0, col("plays"))),
        *(
            F.sum(F.pow(0.5, past_age_days / half_life))
            for half_life in _HALF_LIVES_DAYS
        ),
    ]
    return (
        daily_plays.groupBy("user_id")
        .agg(
            array(*map(log1p, features)).alias("features"),
            bool_or(age_days > 0).alias("has_history"),
            (~bool_or(age_days.between(1 - HORIZON.days, 0))).alias("churned"),
        )
        .filter("has_history")
        .select(
            "user_id", array_to_vector(col("features")).alias("features"), "churned"
        )
    )


def predict_churn(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return each listener's `churn_probability` and `churned` label for the week from `cutoff`.

    Plays on or after the cutoff only affect `churned`, which is valid once that week has ended.
    """
    dated_plays = with_listen_date(plays.filter(all_not_null("user_id", "listen_time")))
    daily_plays = materialize(
        count_by_keys(dated_plays, ["user_id", "listen_date"], "plays")
    )
    label = col("churned").cast("double")
    training_df = _build_labeled_examples(daily_plays, cutoff - HORIZON).withColumn(
        "label", label
    )
    num_examples, num_churned = training_df.agg(count("*"), count_if("churned")).first()
    scoring_df = _build_labeled_examples(daily_plays, cutoff)
    if 0 < num_churned < num_examples:
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed churn rate.
        probability = lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        "user_id", probability.alias("churn_probability"), "churned"
    )
