"""Explicit schemas for messages and tables. All columns are nullable, and schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def layout(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The JSON payload that producers publish for each sale.
PAYLOAD_SCHEMA = layout(
    vente_id=LongType(),
    client_id=LongType(),
    produit_id=LongType(),
    timestamp=StringType(),
    quantite=IntegerType(),
    montant=DoubleType(),
    client_nom=StringType(),
    produit_nom=StringType(),
    categorie=StringType(),
    pays=StringType(),
    segment=StringType(),
)

# Newer producers also include the sales channel and the shipping fee.
EXTENDED_PAYLOAD_SCHEMA = layout(
    PAYLOAD_SCHEMA, canal=StringType(), frais_port=DoubleType()
)

MESSAGE_SCHEMA = layout(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    value=BinaryType(),
)

BRONZE_SCHEMA = layout(
    PAYLOAD_SCHEMA,
    timestamp_event=TimestampType(),
    date_ingestion=TimestampType(),
    jour=StringType(),
)
BRONZE_PARTITION_COLUMN = "jour"
# Bronze with lineage columns, for tracing reported figures back to individual messages.
TRACEABLE_BRONZE_SCHEMA = layout(
    BRONZE_SCHEMA, msg_partition=LongType(), msg_offset=LongType()
)

SILVER_SCHEMA = layout(
    window_start=TimestampType(),
    window_end=TimestampType(),
    client_id=LongType(),
    client_nom=StringType(),
    pays=StringType(),
    segment=StringType(),
    total_quantite=LongType(),
    total_depense=DoubleType(),
    nb_achats=LongType(),
    panier_moyen=DoubleType(),
    est_client_fidele=BooleanType(),
)

# Silver with support for upserting late sales. Updating an average requires the count of amounts behind it,
# and partitioning by day lets a merge rewrite only the affected partitions.
MERGEABLE_SILVER_SCHEMA = layout(
    SILVER_SCHEMA,
    nb_montants=LongType(),
    inserted_by=StringType(),
    changed_by=StringType(),
    window_date=DateType(),
)
MERGEABLE_SILVER_PARTITION_COLUMN = "window_date"

# Silver aggregated for the dashboard. ``grain`` says which of the four keys a row is grouped by; the others are null.
GOLD_KEY_SCHEMA = layout(
    window_start=TimestampType(),
    client_nom=StringType(),
    pays=StringType(),
    segment=StringType(),
)
GOLD_TOTALS_SCHEMA = layout(
    nb_fenetres=LongType(),
    nb_fenetres_fideles=LongType(),
    nb_achats=LongType(),
    total_depense=DoubleType(),
    nb_paniers=LongType(),
    total_paniers=DoubleType(),
)
GOLD_SCHEMA = layout(
    StructType([*GOLD_KEY_SCHEMA, *GOLD_TOTALS_SCHEMA]), grain=StringType()
)
GOLD_PARTITION_COLUMN = "grain"

ENTERED_SALE_SCHEMA = layout(
    vente_id=LongType(),
    client_id=LongType(),
    produit_id=LongType(),
    date_vente=TimestampType(),
    quantite=IntegerType(),
    prix_unitaire=DoubleType(),
)
CLIENT_SCHEMA = layout(
    id=LongType(), nom=StringType(), pays=StringType(), segment=StringType()
)
PRODUCT_SCHEMA = layout(id=LongType(), nom=StringType(), categorie=StringType())
PRICE_BAND_SCHEMA = layout(
    categorie=StringType(), prix_min=DoubleType(), prix_max=DoubleType()
)
