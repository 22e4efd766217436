"""Find malformed or duplicate time-series documents that would silently distort the evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import DOCUMENT_KEY
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents
from gatecast.operators.joins import skew_join


def validate_documents(documents: DataFrame, slot_value: str = "v") -> DataFrame:
    """Return one row per `doc_id` and `problem`. `slot_value` is a slot's value field path."""
    return _find_malformed_documents(documents, slot_value).unionByName(
        _find_duplicate_keys(documents)
    )


def _find_malformed_documents(documents: DataFrame, slot_value: str) -> DataFrame:
    slot_count = "bigint(coalesce(array_size(hour.v), 0))"
    has_value = f"array_max(hour.v.{slot_value}) IS NOT NULL"
    checks = {
        "null_header": ~all_not_null("id_fg", "id_mt", "ts", "gr"),
        "hour_count": F.expr("array_size(vals.v) IS DISTINCT FROM 24"),
        "slot_count": F.expr(f"exists(vals.v, hour -> {slot_count} * gr != 60)"),
        "no_values": F.expr(f"exists(vals.v, hour -> {has_value}) IS NOT TRUE"),
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return documents.select("doc_id", F.explode(problems).alias("problem")).where(
        all_not_null("problem")
    )


def _find_duplicate_keys(documents: DataFrame) -> DataFrame:
    keyed_documents = filter_point_documents(documents).where(
        all_not_null(*DOCUMENT_KEY)
    )
    duplicate_keys = (
        keyed_documents.groupBy(*DOCUMENT_KEY)
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = skew_join(keyed_documents, duplicate_keys, DOCUMENT_KEY).where(
        "doc_id > original"
    )
    return duplicates.selectExpr("doc_id", "'repeated_key' AS problem")
