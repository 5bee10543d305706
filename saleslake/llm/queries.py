"""Predefined queries over a directory containing the ``documents``, ``embeddings`` and ``labels`` tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.embedding_duplicates import find_embedding_duplicates
from saleslake.llm.language import LanguageModel
from saleslake.llm.mixing import build_mix_schedule
from saleslake.llm.near_duplicates import find_duplicate_groups
from saleslake.llm.pieces import encode_pieces
from saleslake.llm.substrings import remove_repeats
from saleslake.llm.token_counts import count_section_tokens, split_prose_sections
from saleslake.llm.top_k import top_inner_products
from saleslake.llm.toxicity import SeverityModel
from saleslake.llm.vectors import quantize
from saleslake.sources.locations import literal_pattern

TRAINING_DROPOUT = 0.1


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(
        literal_pattern(f"{str(sf_dir).rstrip('/')}/{name}.parquet")
    )


def expected_sql(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for query ``name``, which runs against views of the tables."""
    return (resources.files(__package__) / f"{name}.sql").read_text("utf-8")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, on vectors quantized to 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then score each document's expected severity from 0 (clean) to 3 (severe)."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return (
        SeverityModel.fit(documents, labels, split_toxic_into=3)
        .score(documents)
        .drop("text")
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens in each document's headline, lead and paragraphs, assigning boundary tokens by middle character."""
    return count_section_tokens(
        read_table(spark, sf_dir, "documents"),
        split_prose_sections("text"),
        rule="middle",
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; return word counts and the remaining text's hash."""
    cleaned = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), min_words=50
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mix schedule targeting 95% of maximum entropy, with at most four epochs per source."""
    return build_mix_schedule(read_table(spark, sf_dir, "documents"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, its connected component and kept flag."""
    return find_embedding_duplicates(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and score. A third is held out from training to measure accuracy."""
    documents = read_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(documents.filter(~_is_held_out()))
    held_out = F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")
    return model.identify(documents.select("doc_id", held_out, "text")).drop("text")


def dropout_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with 10% BPE-dropout, and report whether the text round-trips."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(documents, TRAINING_DROPOUT, verify=True)
    return encoded.select(
        "doc_id", F.array_size("piece_ids").alias("n_pieces"), "lossless", "piece_ids"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a weighted Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_duplicate_groups(read_table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
