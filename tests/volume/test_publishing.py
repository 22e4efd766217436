"""Tests for the task sizing that bounds partitions in the evaluation's single forecast shuffle."""

from pathlib import Path
from gatecast.operators import sizing


def test_task_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 1)
    folder = f"{tmp_path}/100% of a+b"
    spark.range(9).write.parquet(folder)
    total_bytes = sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
    assert sizing.estimate_task_count(spark.read.parquet(folder)) == total_bytes
    assert sizing.estimate_task_count(spark.range(9)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
