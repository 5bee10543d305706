"""Outlier scores that measure how far each sale deviates from its product and client baselines."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from saleslake.operators.joins import lookup_join
from saleslake.session import materialize

# Features compared against the client's other sales, mapped to their source columns.
BEHAVIOUR_FEATURES = {"quantity": "quantite", "amount": "montant"}
# Lower bound on the spread, about 10% on the log scale, so that discounts are not flagged as anomalies.
MIN_SPREAD = 0.1
# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
INTERDECILE_RANGE = 2.563
# Prior strength: the number of sales at which client and global statistics are weighted equally.
CLIENT_PRIOR = 10


def score_sale_outliers(bronze: DataFrame) -> DataFrame:
    """Score every sale that has an amount or a quantity; ``score`` is its largest deviation and ``reason`` names it.

    Deviations are absolute z-scores on the asinh scale, a log-like scale that supports zero and negative values. Unit
    price is compared with the product's median. Quantity and amount are compared with the client's means, which
    are shrunk towards the global means when the client has few sales.
    """
    sales = bronze.dropna(how="all", subset=["montant", "quantite"]).select(
        "vente_id",
        "client_id",
        "produit_id",
        "timestamp_event",
        "quantite",
        "montant",
        F.when(F.col("quantite") > 0, F.col("montant") / F.col("quantite")).alias(
            "prix_unitaire"
        ),
    )
    scaled_sales = sales.withColumns(
        {feature: F.asinh(column) for feature, column in BEHAVIOUR_FEATURES.items()}
    )
    moments = _client_moments(scaled_sales)
    global_moments = moments.agg(
        *(F.sum(name).alias(name) for name in moments.drop("client_id").columns)
    ).first()
    enriched = lookup_join(
        lookup_join(scaled_sales, _product_price_stats(sales), "produit_id"),
        moments,
        "client_id",
    )

    deviations = {
        "price": F.abs(F.asinh("prix_unitaire") - F.col("price_centre"))
        / F.col("price_spread"),
        **{
            feature: _client_z_score(feature, global_moments)
            for feature in BEHAVIOUR_FEATURES
        },
    }
    score_columns = {name: f"{name}_score" for name in deviations}
    score_exprs = (
        deviation.alias(score_columns[name]) for name, deviation in deviations.items()
    )
    scored = enriched.select(*sales.columns, "prix_habituel", *score_exprs)
    reason = F.coalesce(
        *(
            F.when(F.col(column) == F.col("score"), name)
            for name, column in score_columns.items()
        )
    )
    return scored.withColumn("score", F.greatest(*score_columns.values())).withColumn(
        "reason", reason
    )


def _product_price_stats(sales: DataFrame) -> DataFrame:
    """Compute each product's median unit price, and the centre and spread of its prices on the asinh scale."""
    deciles = F.percentile_approx("prix_unitaire", [0.1, 0.5, 0.9], 1000)
    p10, p50, p90 = (F.asinh(deciles[i]) for i in range(3))
    return materialize(
        sales.groupBy("produit_id").agg(
            deciles[1].alias("prix_habituel"),
            p50.alias("price_centre"),
            F.greatest((p90 - p10) / INTERDECILE_RANGE, F.lit(MIN_SPREAD)).alias(
                "price_spread"
            ),
        )
    )


def _client_moments(scaled_sales: DataFrame) -> DataFrame:
    """Aggregate the count, sum and sum of squares per client and feature, used to derive the mean and variance."""
    moments = []
    for feature in BEHAVIOUR_FEATURES:
        value = F.col(feature)
        moments += [
            F.count(value).alias(f"{feature}_count"),
            F.sum(value).alias(f"{feature}_sum"),
            F.sum(value * value).alias(f"{feature}_squares"),
        ]
    return materialize(scaled_sales.groupBy("client_id").agg(*moments))


def _client_z_score(feature: str, global_moments: Row) -> Column:
    """Return a sale's absolute z-score against its client's mean, using ``global_moments`` as the prior."""

    def smoothed_mean(moment: str) -> Column:
        sum_col = f"{feature}_{moment}"
        count_col = f"{feature}_count"
        global_mean = (
            global_moments[sum_col] / global_moments[count_col]
            if global_moments[count_col]
            else 0.0
        )
        return (F.zeroifnull(sum_col) + CLIENT_PRIOR * global_mean) / (
            F.zeroifnull(count_col) + CLIENT_PRIOR
        )

    mean = smoothed_mean("sum")
    variance = F.greatest(smoothed_mean("squares") - mean * mean, F.lit(MIN_SPREAD**2))
    return F.abs(F.col(feature) - mean) / F.sqrt(variance)
