"""Convert raw documents to training tokens: filter, deduplicate in two passes, mix and tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the ``documents`` schema,
and each output is written to Parquet before the next stage reads it. In every stage, extra columns
pass through, long texts are not truncated, and empty input produces empty output. See the individual
operators for tie-breaking and the handling of null ids, languages and sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.bpe import BytePairCodec
from landfall.llm.frames import NON_WHITESPACE_PATTERN, restore_columns, stash_columns
from landfall.llm.jobs import RANK_FILE, SOURCE_WEIGHTS, read_table
from landfall.llm.minhash import drop_near_duplicates
from landfall.llm.mixing import cyclic_weights, mix_corpus
from landfall.llm.pretokens import resolve_vocabulary_path
from landfall.llm.quality import drop_low_quality
from landfall.llm.suffix_dedup import remove_repeated_bytes
from landfall.workspace import materialize, saved_steps


def keep_regular_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or outliers within their source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group.

    Rows with the same id and text are deduplicated to one row. Empty texts are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings. Drop a document only if the removal leaves it blank."""
    deduped_df = remove_repeated_bytes(stash_columns(docs, "doc_id", "text"))
    deduped_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(NON_WHITESPACE_PATTERN)
    )
    return _replace_text(deduped_df, docs, "kept_text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2 and 1. Documents appear once per epoch; blank ones are dropped."""
    mixed_df = mix_corpus(
        stash_columns(docs, "doc_id", "text", "source"),
        cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    return _replace_text(mixed_df, docs, "text")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))
    encoded_df = stash_columns(docs, token_ids=codec.encode("text")).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
    return restore_columns(encoded_df, docs, "token_ids", "n_tokens").drop("text")


STAGES = [
    ("quality_rules", keep_regular_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_bytes),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with saved_steps(spark) as save:
        for _, stage in STAGES[:-1]:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _replace_text(df: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Restore the columns of ``docs`` in order, updating ``text`` and ``n_chars`` from ``text_col``."""
    updated_columns = {
        "text": F.col(text_col),
        "n_chars": F.length(text_col).cast("long"),
    }
    return restore_columns(df, docs, **updated_columns)
