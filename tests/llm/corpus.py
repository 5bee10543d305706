"""Helpers for building test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.queries import expected_sql
from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Inputs that have caused text-processing bugs before.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "  leading and  trailing  ",
    "nul\x00inside",
    "no\xa0break spaces\x1c\x85",
    "é é İ ß ﬁ Ａ",
    "日本語のテキスト 😀👩‍👩‍👧",
    "▁mark ▁ <s> </s> <0x41> <|endoftext|>",
    "12 345 !!! ...",
]


def make_partitioned_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, schema, (dict(zip(schema.names, row)) for row in rows)
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_partitioned_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose ``names`` collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def words(count: int, seed: object, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_expected_sql(name: str, table: str, folder: str | Path) -> pa.Table:
    """Run the package's SQL file ``name`` in DuckDB against one table in ``folder``."""
    path = Path(folder, f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        return connection.sql(expected_sql(name)).to_arrow_table()
