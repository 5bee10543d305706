"""Data quality checks: column profiling, schema drift, duplicate IDs and missing messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField

from saleslake.functions.money import sum_or_zero
from saleslake.functions.text import has_text
from saleslake.functions.times import parse_timestamp, utc_date
from saleslake.operators.joins import lookup_join, with_group_totals
from saleslake.operators.messages import message_text, with_json_object
from saleslake.operators.ordering import with_previous_row
from saleslake.schemas import PAYLOAD_SCHEMA
from saleslake.session import materialize

OFFSETS_PER_BLOCK = 1 << 14
_YEAR_FIRST_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d"
_DAY_FIRST_DATE = r"^\d\d?[/.-]\d\d?[/.-]\d{4}"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def bronze_status(bronze: DataFrame) -> DataFrame:
    """Summarize Bronze in one row: row counts, event time range, batch count, freshness and partition count."""
    partition_stats = bronze.groupBy("date_ingestion", "jour").agg(
        F.count("*").alias("rows"),
        F.count("timestamp_event").alias("timed_rows"),
        F.min("timestamp_event").alias("first"),
        F.max("timestamp_event").alias("last"),
    )
    return partition_stats.agg(
        sum_or_zero("rows").alias("nb_rows"),
        sum_or_zero("timed_rows").alias("nb_with_event_time"),
        F.min("first").alias("first_event"),
        F.max("last").alias("last_event"),
        F.count_distinct("date_ingestion").alias("nb_batches"),
        F.max("date_ingestion").alias("last_ingestion"),
        F.count_distinct(F.struct("jour")).alias("nb_partitions"),
    )


def describe_columns(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Return one row per column with its ordinal position, data type, partition column flag and non-null count."""
    descriptions = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtype).alias("data_type"),
            F.lit(name == partition_by).alias("is_partition"),
            F.count(name).alias("non_null_rows"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*descriptions).alias("columns")).select(F.inline("columns"))


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile payload columns per ingestion day: null, blank and exact distinct counts, and min/max value or length."""

    def to_typed_struct(field: StructField) -> Column:
        """Build a struct of the column's name and value, using whichever of three typed fields is lossless."""
        target = {StringType(): "text", DoubleType(): "real"}.get(
            field.dataType, "whole"
        )
        dtypes = {"whole": "bigint", "real": "double", "text": "string"}
        values = (
            (F.col(field.name) if k == target else F.lit(None)).cast(dtype).alias(k)
            for k, dtype in dtypes.items()
        )
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    unpivoted = bronze.select(
        utc_date("date_ingestion").alias("ingestion_date"),
        F.inline(F.array(*map(to_typed_struct, PAYLOAD_SCHEMA))),
    )
    value_or_length = F.coalesce(
        F.col("whole").cast("double"), "real", F.length("text").cast("double")
    )
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("ingestion_date", "column_name")
        .agg(
            F.sum("count").alias("nb_rows"),
            sum_or_zero(F.when(value_or_length.isNull(), F.col("count"))).alias(
                "nb_null"
            ),
            sum_or_zero(F.when(F.trim("text") == "", F.col("count"))).alias("nb_blank"),
            F.count(value_or_length).alias("nb_distinct"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def sale_id_reuse(bronze: DataFrame) -> DataFrame:
    """Classify each duplicated sale ID as a resent sale, an ID reused for different sales, or both."""
    sales = (
        bronze.filter(F.isnotnull("vente_id"))
        .groupBy(PAYLOAD_SCHEMA.names)
        .agg(
            F.count("*").alias("copies"),
            F.min("timestamp_event").alias("first"),
            F.max("timestamp_event").alias("last"),
        )
    )
    num_rows = F.sum("copies")
    num_distinct = F.count("*")
    id_stats = sales.groupBy("vente_id").agg(
        num_rows.alias("nb_rows"),
        num_distinct.alias("nb_sales"),
        F.when(num_distinct == 1, "resent")
        .when(num_distinct == num_rows, "reused")
        .otherwise("both")
        .alias("kind"),
        sum_or_zero(F.col("montant") * (F.col("copies") - 1)).alias("montant_resent"),
        F.min("first").alias("first_event"),
        F.max("last").alias("last_event"),
    )
    return id_stats.filter(F.col("nb_rows") >= 2)


def summarize_invalid_timestamps(bronze: DataFrame) -> DataFrame:
    """Summarize the rows and revenue excluded from Silver by a null event time, per ingestion day and ``defect``.

    Each defect needs a different fix: a day-first timestamp can be recovered, but an impossible one must be resent.
    """
    raw_timestamp = F.col("timestamp")
    defect = (
        F.when(~has_text(raw_timestamp), "missing")
        .when(parse_timestamp(raw_timestamp).isNotNull(), "not_converted")
        .when(raw_timestamp.rlike(_YEAR_FIRST_TIME), "impossible")
        .when(raw_timestamp.rlike(_DAY_FIRST_DATE), "day_first")
        .otherwise("not_a_time")
    )
    return (
        bronze.filter(F.isnull("timestamp_event"))
        .groupBy(
            utc_date("date_ingestion").alias("ingestion_date"), defect.alias("defect")
        )
        .agg(
            F.count("*").alias("nb_rows"),
            sum_or_zero("montant").alias("montant_lost"),
            F.min(raw_timestamp).alias("example"),
        )
    )


def unpublishable_sales(
    source_sales: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales left unpublished by a missing or unknown client or product, with the first ``reason`` to fix."""
    joined = source_sales
    for key, lookup in (("client_id", clients), ("produit_id", products)):
        joined = lookup_join(
            joined,
            lookup.select(F.col("id").alias(key), F.lit(True).alias(f"{key}_listed")),
            key,
        )
    null_checks = {
        "no_client": "client_id",
        "unknown_client": "client_id_listed",
        "no_product": "produit_id",
        "unknown_product": "produit_id_listed",
    }
    reason = F.coalesce(
        *(F.when(F.isnull(column), name) for name, column in null_checks.items())
    )
    return joined.select(*source_sales.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def find_duplicate_sales(source_sales: DataFrame) -> DataFrame:
    """Find sales duplicated under different IDs, and the revenue that publishing them would overcount."""
    dedup_cols = [name for name in source_sales.columns if name != "vente_id"]
    sales = source_sales.groupBy(dedup_cols).agg(
        F.count("*").alias("nb_entries"),
        F.min("vente_id").alias("first_vente_id"),
        F.max("vente_id").alias("last_vente_id"),
    )
    duplicate_revenue = (
        F.col("prix_unitaire") * F.col("quantite") * (F.col("nb_entries") - 1)
    )
    return sales.filter(F.col("nb_entries") >= 2).withColumn(
        "montant_surplus", duplicate_revenue
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per offset gap in a topic partition, with the timestamps of the messages on either side."""
    lagged = with_previous_row(
        messages.select("msg_partition", "msg_offset", "msg_time"),
        keys=["msg_partition"],
        order=["msg_offset"],
        block=F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK),
    )
    previous_offset = F.col("previous.msg_offset")
    offset = F.col("msg_offset")
    return lagged.filter(offset - previous_offset > 1).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("nb_missing"),
        F.col("previous.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types seen each day, including fields missing from the payload schema."""
    # Parsed as strings, "5" and 5 are indistinguishable, so prefix every JSON string with "s" first.
    tagged_json = F.regexp_replace(message_text(), _JSON_STRING, '"s$1')
    parsed = with_json_object(
        messages, "fields", tagged_json, MapType(StringType(), StringType())
    )
    fields = parsed.filter(F.isnotnull("fields")).select(
        "msg_time",
        F.posexplode_outer(_deduplicate_entries(F.col("fields"))).alias(
            "place", "field"
        ),
    )
    usage = fields.groupBy(
        utc_date("msg_time").alias("msg_date"),
        F.substr("field.key", F.lit(2)).alias("field_name"),
        _json_type(F.col("field.value")).alias("json_type"),
    ).agg(
        F.count("*").alias("nb_messages"),
        F.min("msg_time").alias("first_seen"),
        F.count_if(F.zeroifnull("place") == 0).alias("nb_leading"),
    )
    # Every message, even an empty object, has exactly one first row, so those rows give the daily message count.
    with_totals = with_group_totals(
        materialize(usage), ["msg_date"], day_messages=F.sum("nb_leading")
    )
    return with_totals.filter(F.isnotnull("field_name")).select(
        "msg_date",
        "field_name",
        "json_type",
        "nb_messages",
        (F.col("nb_messages") / F.col("day_messages")).alias("share"),
        "first_seen",
        F.col("field_name").isin(PAYLOAD_SCHEMA.names).alias("in_schema"),
    )


def _deduplicate_entries(fields: Column) -> Column:
    """Return the map entries of a parsed object, keeping only the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last)
    )


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
