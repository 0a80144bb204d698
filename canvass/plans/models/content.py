"""Predict open rates from subject lines."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, ln, lower, regexp_extract_all

from canvass.functions.numbers import safe_divide
from canvass.functions.times import timestamp_ntz_lit
from canvass.plans.mailings.sends import opens_per_mailing
from canvass.session import materialize

# Match a word, a single symbol ('?', an emoji) or end of input, so every subject has a token.
_TOKEN_PATTERN = r"(?U)\w+|[^\w\s]|\z"
_MAX_VOCAB_SIZE = 2**31 - 1
_WORD_REG_PARAM = 0.005

# A mailing with this many opens gets a sample weight of 0.5. More opens bring it closer to 1.
_HALF_WEIGHT_OPENS = 10

# Fallback prediction when there is no training data.
_DEFAULT_OPEN_RATE = 0.2


def predict_subject_open_rates(
    mailings: DataFrame, opens: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return actual and predicted open rates for mailings created at or after the cutoff.

    A ridge regression on subject tokens is fitted to the log open rates of earlier mailings, so
    each token has a multiplicative effect on the rate.
    """
    sent_mailings = mailings.filter("subject IS NOT NULL AND expected_send_count > 0")
    dataset = materialize(
        sent_mailings.withColumnRenamed("id", "mailing_id")
        .join(opens_per_mailing(opens), "mailing_id")
        .select(
            "mailing_id",
            "created_at",
            safe_divide("opens", "expected_send_count").alias("open_rate"),
            safe_divide("opens", col("opens") + _HALF_WEIGHT_OPENS).alias("trust"),
            regexp_extract_all(lower("subject"), lit(_TOKEN_PATTERN), 0).alias("words"),
        )
    )
    train_df = dataset.filter(col("created_at") < timestamp_ntz_lit(cutoff))
    scoring_df = dataset.filter(col("created_at") >= timestamp_ntz_lit(cutoff))
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", ln(lit(_DEFAULT_OPEN_RATE)))
    else:
        vectorizer = CountVectorizer(
            inputCol="words",
            outputCol="features",
            vocabSize=_MAX_VOCAB_SIZE,
            binary=True,
        )
        ridge = LinearRegression(
            weightCol="trust", regParam=_WORD_REG_PARAM, standardization=False
        )
        model = Pipeline(stages=[vectorizer, ridge]).fit(
            train_df.withColumn("label", ln("open_rate"))
        )
        predictions = model.transform(scoring_df)
    return predictions.select(
        "mailing_id", "open_rate", exp("prediction").alias("predicted_rate")
    )
