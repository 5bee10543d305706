"""Reconcile denormalised sale attributes with the client directory and product catalogue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import has_text, normalize_text
from saleslake.functions.times import utc_date
from saleslake.operators.joins import lookup_join

# Map each sale attribute to its source column in the directory or catalogue.
CLIENT_FIELDS = {"client_nom": "nom", "pays": "pays", "segment": "segment"}
PRODUCT_FIELDS = {"produit_nom": "nom", "categorie": "categorie"}


def client_attributes(clients: DataFrame, prefix: str = "") -> DataFrame:
    """Rename directory columns to match the sales schema, prepending ``prefix`` to each attribute name."""
    return _select_attributes(clients, "client_id", CLIENT_FIELDS, prefix)


def product_attributes(products: DataFrame, prefix: str = "") -> DataFrame:
    """Rename catalogue columns to match the sales schema, prepending ``prefix`` to each attribute name."""
    return _select_attributes(products, "produit_id", PRODUCT_FIELDS, prefix)


def _select_attributes(
    reference_df: DataFrame, join_key: str, column_map: Mapping[str, str], prefix: str
) -> DataFrame:
    renamed_cols = (
        F.col(source).alias(prefix + name) for name, source in column_map.items()
    )
    return reference_df.select(F.col("id").alias(join_key), *renamed_cols)


def fill_attributes(
    bronze: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Fill null or blank Bronze attributes from the directory and catalogue, counting them in ``nb_filled``.

    Populated values are never overwritten. Only the few incomplete rows are joined.
    """
    fields = [*CLIENT_FIELDS, *PRODUCT_FIELDS]
    is_complete = F.least(*(has_text(name) for name in fields))
    joined = lookup_join(
        bronze.filter(~is_complete), client_attributes(clients, "listed_"), "client_id"
    )
    joined = lookup_join(joined, product_attributes(products, "listed_"), "produit_id")

    can_fill = {name: ~has_text(name) & has_text(f"listed_{name}") for name in fields}
    values = {
        name: F.when(cond, F.col(f"listed_{name}")).otherwise(F.col(name))
        for name, cond in can_fill.items()
    }
    filled_df = joined.withColumns(
        {**values, "nb_filled": sum(cond.cast("int") for cond in can_fill.values())}
    )
    complete_df = bronze.filter(is_complete).withColumn("nb_filled", F.lit(0))
    return complete_df.unionByName(filled_df.select(complete_df.columns))


def attribute_mismatches(
    bronze: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows and ids by ingestion date, attribute and match status against the directory or catalogue."""
    by_client = _count_mismatches(
        bronze, client_attributes(clients, "listed_"), "client_id", list(CLIENT_FIELDS)
    )
    by_product = _count_mismatches(
        bronze,
        product_attributes(products, "listed_"),
        "produit_id",
        list(PRODUCT_FIELDS),
    )
    return by_client.unionByName(by_product)


def _count_mismatches(
    bronze: DataFrame, reference_df: DataFrame, join_key: str, fields: list[str]
) -> DataFrame:
    """Count match statuses, pre-aggregating by attribute values so a hot key contributes few rows to the join."""

    def match_status(name: str) -> Column:
        sale_value = F.col(name)
        reference_value = F.col(f"listed_{name}")
        return (
            F.when(F.isnull(join_key), "no_id")
            .when(F.isnull("is_listed"), "unknown_id")
            .when(sale_value.eqNullSafe(reference_value), "equal")
            .when(sale_value.isNull(), "null_in_sale")
            .when(reference_value.isNull(), "null_in_reference")
            .when(
                normalize_text(sale_value) == normalize_text(reference_value),
                "spelling",
            )
            .otherwise("different")
        )

    value_counts = bronze.groupBy(
        utc_date("date_ingestion").alias("ingestion_date"), join_key, *fields
    ).count()
    statuses = [
        F.struct(F.lit(name).alias("field_name"), match_status(name).alias("status"))
        for name in fields
    ]
    return (
        lookup_join(
            value_counts, reference_df.withColumn("is_listed", F.lit(True)), join_key
        )
        .select("ingestion_date", join_key, "count", F.inline(F.array(*statuses)))
        .groupBy("ingestion_date", "field_name", "status")
        .agg(
            F.sum("count").alias("nb_rows"), F.count_distinct(join_key).alias("nb_ids")
        )
    )


def refresh_directory(clients: DataFrame, bronze: DataFrame) -> DataFrame:
    """Upsert the latest non-blank client attributes from sales into the directory, excluding clients with no name."""

    def latest_non_blank(name: str) -> Column:
        return F.max(
            F.when(has_text(name), F.struct("timestamp_event", "date_ingestion", name))
        )[name]

    updates = (
        bronze.filter(F.isnotnull("client_id") & F.isnotnull("timestamp_event"))
        .groupBy(F.col("client_id").alias("id"))
        .agg(
            *(
                latest_non_blank(name).alias(f"seen_{column}")
                for name, column in CLIENT_FIELDS.items()
            )
        )
    )
    merged_cols = (
        F.coalesce(f"seen_{column}", column).alias(column)
        for column in CLIENT_FIELDS.values()
    )
    return (
        clients.join(updates, "id", "full")
        .select("id", *merged_cols)
        .filter(F.isnotnull("nom"))
    )


def directory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tag each row of ``after`` with its ``merge_action`` relative to ``before``: inserted, updated or unchanged."""
    values = F.struct(*CLIENT_FIELDS.values())
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == values, "unchanged")
        .otherwise("updated")
    )
    previous_values = before.select("id", values.alias("earlier"))
    return after.join(previous_values, "id", "left").select(
        *after.columns, action.alias("merge_action")
    )
