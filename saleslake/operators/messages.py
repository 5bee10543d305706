"""Serialize sales to and from JSON messages. Parsing supports batch and streaming and never fails on bad input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from saleslake.functions.times import parse_timestamp, format_utc_timestamp
from saleslake.operators.directory import client_attributes, product_attributes
from saleslake.operators.joins import lookup_join
from saleslake.schemas import PAYLOAD_SCHEMA

# By default, Spark's parser accepts single quotes and NaN, which are not valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of message"
_SALE_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# Minimum and maximum quantity of a valid sale, inclusive.
QUANTITY_RANGE = (1, 5)


def denormalise_sales(
    source_sales: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Build sale payloads enriched with client and product attributes, so that consumers need no lookup.

    Sales with no matching client or product are dropped.
    """
    with_client = lookup_join(
        source_sales, client_attributes(clients), "client_id", "inner"
    )
    with_product = lookup_join(
        with_client, product_attributes(products), "produit_id", "inner"
    )
    derived = {
        "timestamp": format_utc_timestamp("date_vente"),
        "montant": F.col("prix_unitaire") * F.col("quantite"),
    }
    return with_product.withColumns(derived).select(PAYLOAD_SCHEMA.names)


def encode_sales(sales: DataFrame) -> DataFrame:
    """Serialize each sale into ``value`` as a single-line JSON object with all payload fields, including nulls."""
    return sales.select(
        F.to_json(F.struct(*PAYLOAD_SCHEMA.names), {"ignoreNullFields": "false"}).alias(
            "value"
        )
    )


def message_text() -> Column:
    """Decode the message ``value`` as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col("value").cast("string"))


def with_json_object(
    messages: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse ``text`` into the struct or map ``output_col``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content and treats a syntax error inside an object as a single bad field. To catch
    both, the text is wrapped in brackets and must form a valid one-element array. Since the text could close the
    brackets itself, the parser must also reach an appended sentinel. Emitting the result from a generator blocks
    predicate pushdown, which would make each downstream filter parse the message again.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f',{{"timestamp":"{_END_SENTINEL}"}}]')
    )
    parsed = F.when(
        is_single_value,
        F.from_json(with_sentinel, ArrayType(schema), _STRICT_JSON_OPTIONS),
    )
    items = F.col(output_col)
    is_single_object = (F.size(items) == 2) & (
        F.get(items, 1)["timestamp"] == _END_SENTINEL
    )
    with_items = messages.withColumn(output_col, F.explode_outer(F.array(parsed)))
    return with_items.withColumn(output_col, F.when(is_single_object, F.get(items, 0)))


def parse_sales(
    messages: DataFrame,
    schema: StructType = PAYLOAD_SCHEMA,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse each message into a row of payload fields, followed by the message columns in ``keep_cols``.

    Missing or mistyped fields become null without affecting the rest. If a message is not a JSON object, all of its
    payload fields are null.
    """
    return with_json_object(messages, "sale", message_text(), schema).select(
        "sale.*", *keep_cols
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``sale`` and a rejection ``reason``: the first failed validation rule, or null if valid."""
    sale = F.col("sale")
    rules = {
        "not_json_object": sale.isNotNull(),
        "bad_id": sale.vente_id.isNotNull()
        & sale.client_id.isNotNull()
        & sale.produit_id.isNotNull(),
        "bad_time": sale.timestamp.rlike(_SALE_TIME_PATTERN)
        & parse_timestamp(sale.timestamp).isNotNull(),
        "bad_quantity": sale.quantite.between(*QUANTITY_RANGE),
        "bad_amount": sale.montant > 0,
    }
    reason = F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items())
    )
    return with_json_object(
        messages, "sale", message_text(), PAYLOAD_SCHEMA
    ).withColumn("reason", reason)
