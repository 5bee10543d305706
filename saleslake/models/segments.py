"""Client segmentation: clustering on purchase behaviour, and classification trained on client directory labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.times import utc_date
from saleslake.operators.clients import recency_frequency_spend
from saleslake.session import materialize

SEED = 7
# Hold out one in N labelled clients to measure accuracy.
HOLDOUT_MODULUS = 5


def cluster_clients(bronze: DataFrame, today: date, num_clusters: int = 5) -> DataFrame:
    """Cluster all clients with k-means on log-transformed, standardised recency, frequency and spend."""
    clients = materialize(recency_frequency_spend(bronze, today, F.sum("montant")))
    log_cols = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "nb_achats", "total_depense")
    ]
    means, stddevs = clients.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, mean, stddev in zip(log_cols, means, stddevs)
        if stddev
    ]
    if not scaled_cols:
        return clients.withColumn("cluster", F.lit(0))
    features_df = clients.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(
        k=num_clusters, seed=SEED, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_purchase_profiles(bronze: DataFrame) -> DataFrame:
    """Return each client's ``nb_achats`` and a ``signals`` array of frequency, quantity and price features."""
    units = F.when(F.col("quantite") > 0, F.col("quantite"))
    log_price = F.when(F.col("montant") > 0, F.log(F.col("montant") / units))
    daily_stats = (
        bronze.filter(F.isnotnull("client_id"))
        .groupBy("client_id", utc_date("timestamp_event").alias("day"))
        .agg(
            F.count("*").alias("sales"),
            F.count(units).alias("counted"),
            F.sum(F.log(units)).alias("log_units"),
            F.count_if(units == 1).alias("single_units"),
            F.count(log_price).alias("priced"),
            F.sum(log_price).alias("log_prices"),
        )
    )
    sale_count = F.sum("sales")
    # Down-weight behavioural features for clients with only a few sales.
    shrinkage_factor = sale_count / (sale_count + 2)
    behaviour_features = [
        F.try_divide(F.sum("log_units"), F.sum("counted")),
        F.try_divide(F.sum("single_units"), F.sum("counted")),
        F.try_divide(F.sum("log_prices"), F.sum("priced")),
        F.log(sale_count / F.count("*")),
    ]
    features = [
        F.log(sale_count),
        F.log1p(F.count("day")),
        F.log1p(F.datediff(F.max("day"), F.min("day"))),
        (F.sum("priced") == 0).cast("double"),
        shrinkage_factor,
        *(feature * shrinkage_factor for feature in behaviour_features),
    ]
    return daily_stats.groupBy("client_id").agg(
        sale_count.alias("nb_achats"),
        F.array(*map(F.zeroifnull, features)).alias("signals"),
    )


def predict_segments(bronze: DataFrame, clients: DataFrame) -> DataFrame:
    """Predict a segment from purchase history for every buyer in the directory, to suggest missing segments.

    Labelled clients are assigned to the ``test`` split by id hash. The segment column in sales is never read.
    """
    is_holdout = F.pmod(F.xxhash64("client_id"), HOLDOUT_MODULUS) == 0
    split = (
        F.when(F.isnull("segment"), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    client_labels = clients.select(F.col("id").alias("client_id"), "segment")
    buyers = materialize(
        build_purchase_profiles(bronze)
        .join(client_labels, "client_id")
        .withColumn("split", split)
    )
    buyers = buyers.withColumn("features", array_to_vector("signals"))
    train_df = buyers.filter(F.col("split") == "train")

    indexer = StringIndexer(inputCol="segment", outputCol="label").fit(train_df)
    segments = list(indexer.labels)
    if len(segments) >= 2:
        model = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4).fit(
            indexer.transform(train_df)
        )
        buyers = model.transform(buyers)
        predicted = F.lit(segments)[F.col("prediction").cast("int")]
    else:
        predicted = F.lit(segments[0] if segments else None).cast("string")
    return buyers.select(
        "client_id",
        "nb_achats",
        "segment",
        "split",
        predicted.alias("segment_predicted"),
    )
