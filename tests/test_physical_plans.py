"""Test the physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.catalog import QUERIES
from gatecast.domain import FORECAST_VALUES, GROUP_HOUR
from gatecast.plans.evaluation import evaluate, score_forecasts
from gatecast.plans.forecasts import AVAILABILITY_COLUMNS
from gatecast.sources.tables import Tables
from tests.rows import at_hour

LAZY_QUERIES = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_single_partition_shuffles_or_python_udfs(
    spark, sample_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def test_evaluation_scans_forecast_values_once(spark, sample_folder, plan_of):
    plan = plan_of(evaluate(Tables(spark, sample_folder)))
    read_schemas = re.findall(r"forecasts\.parquet\]\n.*\nReadSchema: (.*)", plan)
    key_only_schema = "struct<id_fg:bigint,ts_h:timestamp,id_ft:int>"
    assert len([schema for schema in read_schemas if schema != key_only_schema]) == 1


def test_evaluation_broadcasts_only_hot_keys(spark, sample_folder, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(evaluate(Tables(session, sample_folder)))
    broadcast_sources = re.findall(
        r"BroadcastExchange \(\d+\)\n(?:\W*Filter.*\n)?\W*(\w+)", plan
    )
    assert set(broadcast_sources) == {"TakeOrderedAndProject"}


@pytest.mark.parametrize("differing", ["id_pr", "v_baf", None])
def test_hot_group_hour_key_does_not_skew_partitions(spark, differing):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    columns = {
        "id_fg": F.expr("id % 2 * id"),
        "ts_h": F.lit(at_hour(0)),
        "id_ft": F.lit(3),
    }
    columns |= {"id_pr": F.lit(1), **dict.fromkeys(FORECAST_VALUES, F.lit(5.0))}
    forecasts_df = session.range(60_000).withColumns(
        columns | {differing or "unused": F.col("id")}
    )
    measure_cols = dict.fromkeys(
        [*AVAILABILITY_COLUMNS, "v_metered", "capacity", "grid_limit"], F.lit(9.0)
    )
    scored_df = score_forecasts(
        forecasts_df,
        forecasts_df.select(*GROUP_HOUR).distinct().withColumns(measure_cols),
    )
    partition_sizes = [
        size for _, size in scored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (60_000 if differing else 30_001)
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 20
