"""Predefined reports, each applying one operator to a full table in a directory of Parquet tables.

Texts and ids are reported as digests so that two runs can be compared. Where a report or its statistics
can be expressed in SQL, a DuckDB query is stored alongside this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.bpe import BytePairCodec
from landfall.llm.chat import format_reply_trees, extract_masked_texts, parse_turns
from landfall.llm.hamming import find_nearest_neighbors, sign_code
from landfall.llm.licenses.scan import scan_licenses
from landfall.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from landfall.llm.mixing import allocate_budget, cyclic_weights
from landfall.llm.pretokens import resolve_vocabulary_path
from landfall.llm.quality import evaluate_quality
from landfall.llm.reply_trees import to_reply_chains
from landfall.llm.substring_dedup import remove_similar_passages
from landfall.llm.suffix_dedup import remove_repeated_bytes
from landfall.llm.token_counts import count_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether they are typical for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report how many bytes of each document exactly duplicate earlier text, with a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeated_bytes(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    results = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return results.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licenses that each document matches or contains, as a comma-separated list."""
    matches = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.withColumn("licenses", F.array_join("licenses", ","))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbors by sign-bit Hamming distance for each id divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_neighbors(codes, codes.filter(F.col("id") % query_step == 0), k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds a context window of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    counts = count_tokens(docs, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    similarity: float = 0.8,
) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps the document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words, similarity)
    ).drop("text")


def source_mix(
    spark: SparkSession, data_dir: str, *, max_epochs: float = 3
) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and total size unchanged."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    allocations = allocate_budget(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=max_epochs
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def similar_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Report how many words of each document nearly duplicate an earlier one, with a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_similar_passages(docs, min_words, similarity).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format flat conversations and report digests of the turns and masked texts parsed back from the output."""
    parsed = format_reply_trees(to_reply_chains(conversations)).select(
        "conv_id",
        "formatted",
        parse_turns("formatted").alias("turns"),
        F.array_join(extract_masked_texts("formatted", "loss_mask"), "").alias("loss"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
