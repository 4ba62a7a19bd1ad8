"""Text classification of alert causes, which publishers often leave unknown.

Alert text is mostly boilerplate and place names, with only one or two words indicating the cause. With Naive
Bayes the boilerplate dominates unless there are thousands of examples. Here each word is weighted by how specific
it is to a cause, as in a decision list (Yarowsky, 1994), so one discriminative word can determine the prediction.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from timepoint.alerts.history import ALERT_KEY
from timepoint.functions.filters import all_not_null
from timepoint.operators.joins import join_lookup
from timepoint.session import materialize

# Range of codes that identify a specific cause; 1 is "unknown" and 2 is "other".
FIRST_CAUSE, LAST_CAUSE = 3, 12

# A higher exponent favours one cause-specific word over many weakly associated words.
_VOTE_EXPONENT = 8
# Scale votes to integers so that identical text gets the same score regardless of summation order.
_VOTE_SCALE = 10**12


def predict_causes(alerts: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on alerts with a known cause first archived before `train_before`, and predict the cause of the rest."""
    words = _tokenize_alerts(alerts)
    is_training = all_not_null("known_cause") & (col("first_day") < train_before)
    return (
        join_lookup(
            words.filter(~is_training),
            materialize(_fit_word_weights(words.filter(is_training))),
            ["word"],
            "left",
        )
        .groupBy(*ALERT_KEY, "known_cause", "cause")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(*ALERT_KEY, "known_cause")
        .agg(F.max(struct("votes", "cause"))["cause"].alias("predicted_cause"))
    )


def _tokenize_alerts(alerts: DataFrame) -> DataFrame:
    """Tokenize headers and descriptions into one row per alert and distinct word.

    Every alert also gets an empty token, which acts as a weak prior: unseen text defaults to the most common cause.
    """
    known_cause = when(col("cause").between(FIRST_CAUSE, LAST_CAUSE), col("cause"))
    text = lower(concat_ws(" ", F.min("header_text"), F.min("description_text")))
    words = array_union(regexp_extract_all(text, lit(r"\p{L}+"), 0), lit([""]))
    tokenized = materialize(
        alerts.filter(all_not_null("entity_id"))
        .groupBy(*ALERT_KEY)
        .agg(
            F.min(known_cause).alias("known_cause"),
            F.min("partition_date").alias("first_day"),
            words.alias("word"),
        )
    )
    return tokenized.withColumn("word", explode("word"))


def _fit_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute each word's weight for each cause. Adding 1 to the denominator down-weights rare words."""
    smoothed_prob = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return (
        train_df.groupBy("word", col("known_cause").alias("cause"))
        .count()
        .select(
            "word",
            "cause",
            floor(smoothed_prob**_VOTE_EXPONENT * _VOTE_SCALE).alias("vote"),
        )
    )
