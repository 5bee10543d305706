"""Predict repeat purchases and future spend for existing clients.

Both models use point-in-time client features as of a cutoff date. They train on the same features computed one horizon
earlier, whose labels are known by the cutoff, so later sales cannot leak into a prediction.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import sum_or_zero
from saleslake.functions.times import DAY, to_micros, utc_midnight, utc_date
from saleslake.operators.bronze import get_latest_ingestion_time, timed_sales
from saleslake.session import materialize

HORIZON_DAYS = 14
# Half-life of the exponential decay applied to all past days. It keeps features comparable across history lengths.
HALF_LIFE_DAYS = 14
RECENT_SPANS = (7, 14, 28)
# Prior strength: the number of clients at which a segment's carry-over rate and the global rate are weighted equally.
CLASS_PRIOR = 20


def get_latest_cutoff(bronze: DataFrame) -> date:
    """Return the latest cutoff whose full horizon is in ``bronze``, so predictions can be compared with actuals."""
    return get_latest_ingestion_time(bronze).date() - (HORIZON_DAYS - 1) * DAY


def client_activity(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Build per-client features and next-horizon labels as of ``cutoff`` and, for training, one horizon earlier."""
    daily_sales = (
        timed_sales(bronze, "client_id")
        .groupBy("client_id", utc_date("timestamp_event").alias("day"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("montant").alias("spend"),
            F.max("timestamp_event").alias("last"),
        )
    )
    snapshots = [
        F.struct(
            F.lit(is_training).alias("for_training"),
            F.lit(utc_midnight(day)).alias("as_of"),
        )
        for is_training, day in ((False, cutoff), (True, cutoff - HORIZON_DAYS * DAY))
    ]
    age_days = F.datediff(utc_date("as_of"), "day")
    is_past = age_days >= 1
    in_horizon = age_days.between(1 - HORIZON_DAYS, 0)
    weight = F.when(
        is_past, _recent_weight_share(age_days) - _recent_weight_share(age_days - 1)
    )

    def sum_spend_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("spend")))

    activity = (
        daily_sales.select("*", F.inline(F.array(*snapshots)))
        .groupBy("client_id", "for_training", "as_of")
        .agg(
            F.sum(F.when(is_past, F.col("sales"))).alias("nb_achats"),
            F.max(F.when(is_past, F.col("last"))).alias("last_sale"),
            F.max(age_days).alias("known_days"),
            F.count_if(is_past).alias("active_days"),
            *(
                F.count_if(age_days.between(1, span)).alias(f"active_in_{span}")
                for span in RECENT_SPANS
            ),
            sum_or_zero(weight * F.col("spend")).alias("weighted_spend"),
            sum_spend_if(is_past).alias("spend_ever"),
            sum_spend_if(age_days.between(1, HORIZON_DAYS)).alias("spend_before"),
            F.max(in_horizon).alias("bought_again"),
            sum_spend_if(in_horizon).alias("spend_actual"),
        )
    )
    idle_days = (F.unix_micros("as_of") - F.unix_micros("last_sale")) / to_micros(DAY)
    existing_clients = activity.filter(F.isnotnull("last_sale"))
    return materialize(existing_clients.withColumn("idle_days", idle_days))


def _recent_weight_share(days: Column) -> Column:
    """Return the fraction of the total decay weight that falls in the most recent ``days``."""
    return 1 - F.pow(0.5, days / HALF_LIFE_DAYS)


def repeat_purchase_probabilities(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Return the two-week repeat purchase probability and actual outcome for each client seen before ``cutoff``."""
    features = [
        "idle_days",
        _recent_weight_share(F.col("known_days")) * HALF_LIFE_DAYS,
        *(f"active_in_{span}" for span in RECENT_SPANS),
        F.col("nb_achats") / F.col("active_days"),
    ]
    activity = client_activity(bronze, cutoff).withColumns(
        {
            "features": array_to_vector(F.array(*map(F.log1p, features))),
            "label": F.col("bought_again").cast("double"),
        }
    )
    training_df = activity.filter("for_training")
    scoring_df = activity.filter(~F.col("for_training"))
    client_count, repeat_buyer_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < repeat_buyer_count < client_count:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
        predictions = model.transform(scoring_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        predictions = scoring_df.withColumn(
            "probability", F.lit((repeat_buyer_count + 1) / (client_count + 2))
        )
    return predictions.select(
        "client_id", "nb_achats", "last_sale", "bought_again", "probability"
    )


def spend_forecast(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual spend over the next two weeks for each client seen before ``cutoff``.

    Clients are segmented by frequency and recency. The model is each segment's carry-over rate: actual spend divided by
    run-rate spend in the previous horizon. As a ratio of sums, it preserves totals and, unlike a least-squares fit, is
    not skewed by a few very large clients. The run rate uses a client's full history and never decays to zero, so
    dormant clients form their own segments, and are predicted from what similar clients spent on reactivation.
    """
    known_days = F.greatest("known_days", F.lit(HORIZON_DAYS))
    ewma = F.col("weighted_spend") / _recent_weight_share(known_days)
    lifetime_avg = F.col("spend_ever") / known_days
    daily_run_rate = F.greatest((ewma + lifetime_avg) / 2, F.lit(0))
    segments = {
        "frequency_class": F.floor(F.log2(F.col(f"active_in_{RECENT_SPANS[-1]}") + 2)),
        "idle_class": F.floor(F.log2(F.col("idle_days") / 7 + 1)),
    }
    activity = client_activity(bronze, cutoff).withColumns(
        {"at_same_pace": daily_run_rate * HORIZON_DAYS, **segments}
    )
    training_df = activity.filter(F.col("for_training") & (F.col("at_same_pace") > 0))
    segment_rate = (F.sum("spend_actual") / F.sum("at_same_pace")).alias("own")
    segment_stats = materialize(
        training_df.groupBy(*segments).agg(segment_rate, F.count("*").alias("clients"))
    )
    global_rate = segment_stats.agg(
        F.coalesce(F.percentile("own", 0.5, F.col("clients")), F.lit(1.0))
    ).first()[0]
    carry_over = (F.col("clients") * F.col("own") + CLASS_PRIOR * global_rate) / (
        F.col("clients") + CLASS_PRIOR
    )
    rates = segment_stats.select(*segments, carry_over.alias("carry_over"))

    predicted = F.col("at_same_pace") * F.coalesce("carry_over", F.lit(global_rate))
    return (
        activity.filter(~F.col("for_training"))
        # Safe to broadcast: both segment keys are log-scale buckets, so there are a few dozen segments at most.
        .join(F.broadcast(rates), list(segments), "left").select(
            "client_id",
            "spend_before",
            "spend_actual",
            F.greatest(predicted, F.lit(0.0)).alias("spend_predicted"),
        )
    )
