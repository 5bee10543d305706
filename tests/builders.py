"""Builders for test rows and DataFrames. All people, products and sales are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleslake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_SCHEMA

DEFAULT_DATE = "2025-03-03"


def at(text: str) -> datetime:
    """Parse an ISO datetime, or a time on ``DEFAULT_DATE``, as a UTC timestamp."""
    return datetime.fromisoformat(
        text if "-" in text else f"{DEFAULT_DATE} {text}"
    ).replace(tzinfo=UTC)


def sale(time: str | datetime | None = "10:00:05", **fields) -> dict:
    """Build a Bronze row with default values, overridden by ``fields``."""
    event_time = at(time) if isinstance(time, str) else time
    return {
        "vente_id": 1,
        "client_id": 1,
        "produit_id": 1,
        "timestamp": event_time and f"{event_time:%Y-%m-%d %H:%M:%S}",
        "quantite": 1,
        "montant": 100.0,
        "client_nom": "Ana Roux",
        "produit_nom": "Arrosoir",
        "categorie": "Jardin",
        "pays": "Nord",
        "segment": "Pro",
        "timestamp_event": event_time,
        "date_ingestion": event_time or at("10:00"),
        "jour": event_time and f"{event_time:%Y-%m-%d}",
        **fields,
    }


def make_message(time: str = "10:00:05", **fields) -> bytes:
    """Build the JSON message for ``sale(time, **fields)``."""
    payload_fields = {*PAYLOAD_SCHEMA.names, *fields}
    return json.dumps(
        {
            name: value
            for name, value in sale(time, **fields).items()
            if name in payload_fields
        }
    ).encode()


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, rows)


def make_messages_df(spark: SparkSession, *values: bytes | None) -> DataFrame:
    """Build a DataFrame of messages in a single topic partition, with consecutive offsets starting at 0."""
    metadata_rows = (
        {"msg_partition": 0, "msg_offset": offset, "msg_time": at("12:00")}
        for offset in range(len(values))
    )
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        (
            {**metadata, "value": value}
            for metadata, value in zip(metadata_rows, values)
        ),
    )
