"""Convert raw documents to training token IDs: language filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including extra ones. Texts are never truncated, and empty input produces empty
output. Run with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.language import LanguageModel
from saleslake.llm.mixing import mix_documents
from saleslake.llm.near_duplicates import drop_near_duplicates
from saleslake.llm.pieces import encode_pieces
from saleslake.llm.queries import TRAINING_DROPOUT, read_table
from saleslake.llm.rows import apply_preserving_columns, row_key, with_occurrence_index
from saleslake.llm.substrings import remove_repeats
from saleslake.session import build_session, materialize_as_parquet
from saleslake.sources.scratch import Scratch

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents scoring below ``MIN_LANGUAGE_SCORE``.

    Null texts, texts without letters and ties between two languages are also dropped. A null ``lang`` is filled with
    the predicted language. Duplicate rows are scored individually.
    """
    model = LanguageModel.fit(docs)

    def filter_by_score(df: DataFrame) -> DataFrame:
        accepted_df = model.identify(df).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return apply_preserving_columns(docs, filter_by_score, ["lang_pred", "score"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Duplicate rows are reduced to one. Documents with no words or no ID never match others and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop fully duplicated documents.

    Null texts, empty texts and rows without an ID pass through unchanged. Rows with the same ID are not deduplicated
    against each other.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduplicated_df = remove_repeats(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return deduplicated_df.withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, deduplicate_passages, ["n_words", "n_removed"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and interleave them evenly.

    The token budget equals the input token count. Null and empty texts are excluded, duplicate rows count once, and
    null sources are treated as a single source.
    """
    return mix_documents(docs)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` tokenized using merge dropout, and add a ``lossless`` round-trip flag.

    Existing columns with those names are overwritten, and null text produces null. Each occurrence of a document gets
    its own seed, so upsampled copies are segmented differently. Row order is preserved.
    """

    def encode(df: DataFrame) -> DataFrame:
        indexed_df = with_occurrence_index(df, row_key("text"), "draw")
        return encode_pieces(
            indexed_df, TRAINING_DROPOUT, F.col("draw"), verify=True
        ).drop("text")

    return apply_preserving_columns(docs, encode, ["draw"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    The final result is written to ``output_path``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir), output_path)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Prepare the documents of a data folder for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data, options.output)
