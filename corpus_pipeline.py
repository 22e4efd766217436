"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized to shared storage, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm.block_naming import drop_exact_duplicates
from gatecast.llm.corpus import read_table, materialize_and_release_shuffles
from gatecast.llm.near_dedup import drop_near_duplicates
from gatecast.llm.packing import pack
from gatecast.llm.pii import pseudonymize
from gatecast.llm.quality_rules import filter_by_quality, learn_rules
from gatecast.llm.queries import CONTEXT_TOKENS, build_context_chunks, get_surrogate_key


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, or fail the fixed or learned quality rules."""
    return filter_by_quality(
        docs, learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by ID and by text, keeping the longest of texts differing only in whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and updating `n_chars` where text changes."""
    pseudonymized_df = pseudonymize(
        docs.select("text", F.struct("*").alias("row")), get_surrogate_key(spark)
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("replaced") > 0, updated_row).otherwise(F.col("row"))
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs, their checksum and its sequence position."""
    return pack(
        build_context_chunks(docs).withColumn("ids_crc32", F.crc32("ids")),
        CONTEXT_TOKENS,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
    return docs
