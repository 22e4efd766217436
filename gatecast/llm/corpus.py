"""Corpus table schemas and shared helpers for document-level operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.sources.workspace import PARQUET_OPTIONS, new_scratch_folder

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def materialize_and_release_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    Losing an executor then requires no recomputation of this step, and a multi-step job only needs
    scratch space for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the lexicographically greatest text.

    Checks for duplicate IDs first to avoid shuffling the text when they are already unique.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    selected_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return docs.groupBy("doc_id").agg(selected_row.alias("chosen")).select("chosen.*")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_docs`.

    The IDs are materialized before the anti join so that Spark knows their size and can broadcast
    a small set instead of shuffling the text.
    """
    excluded_ids = materialize_and_release_shuffles(
        excluded_docs.select("doc_id"), "dropped"
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
