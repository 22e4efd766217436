"""Queries that run each corpus operator on the tables in a data folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm import block_naming, packing, quality_rules, streaming_bpe
from gatecast.llm.corpus import deduplicate_by_doc_id, read_table
from gatecast.llm.line_dedup import remove_similar_lines
from gatecast.llm.near_dedup import SimilarityConfig, near_copy_classes
from gatecast.llm.pii import pseudonymize
from gatecast.llm.substring_dedup import remove_repeats
from gatecast.llm.token_counts import count_tokens
from gatecast.llm.vocabulary import resolve_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 0

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.gatecast.surrogates.secret"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated passage of at least 35 words and hash the remaining text."""
    return remove_repeats(_read_texts(spark, folder), min_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII and secrets in each text with realistic surrogates."""
    return pseudonymize(_read_texts(spark, folder), get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_similar_lines(_read_texts(spark, folder)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to training sequences, using as few as the packer can find."""
    chunks = build_context_chunks(_read_texts(spark, folder), tokenizer_dir)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksummed, CONTEXT_TOKENS)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and pick one to keep per group."""
    docs = _read_texts(spark, folder)
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        block_naming.WHITE_SPACE,
        F.coalesce("text", F.lit("")),
    )
    digests = deduplicate_by_doc_id(docs).select(
        "doc_id", F.sha2(stripped_text, 256).alias("text_sha256")
    )
    return block_naming.copy_groups(docs).join(digests, "doc_id")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded text."""
    path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return streaming_bpe.round_trip(_read_texts(spark, folder), path).select(
        "doc_id",
        F.expr(f"length(ids) div {streaming_bpe.ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each text and flag texts that exceed the context window."""
    path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return count_tokens(_read_texts(spark, folder), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labels and report which rule, if any, rejects each document."""
    docs = _read_texts(spark, folder)
    rules = quality_rules.learn_rules(docs, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity and pick one to keep per cluster."""
    return near_copy_classes(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=2)
    )


def build_context_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents into chunks that fit the model's context window."""
    path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return packing.tokenize_into_chunks(docs, path, CONTEXT_TOKENS, END_ID)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the pseudonymization key from the session config, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
