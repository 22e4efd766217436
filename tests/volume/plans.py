"""Read the shuffles and scans off a plan."""

import re
from contextlib import redirect_stdout
from io import StringIO
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    columns: set[str]
    partitioning: str

    @property
    def is_sized(self) -> bool:
        """Whether it has a number of tasks that adaptive execution leaves alone."""
        return "REPARTITION_BY_NUM" in self.partitioning


def explain_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as plan:
        rows.explain(mode)
    return plan.getvalue()


def get_scanned_tables(rows: DataFrame) -> list[str]:
    """The name of the input table behind each scan."""
    return re.findall(r"Location: .*/(\w+)\.parquet\]", explain_plan(rows))


def get_shuffles(rows: DataFrame) -> list[Shuffle]:
    found = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", explain_plan(rows)
    )
    return [Shuffle(set(re.findall(r"(\w+)#", columns)), how) for columns, how in found]


def shuffles_with_column(shuffles: list[Shuffle], column: str) -> list[Shuffle]:
    return [shuffle for shuffle in shuffles if column in shuffle.columns]


def assert_minimal_scoring_shuffles(shuffles: list[Shuffle], times: int) -> None:
    """The forecasts are shuffled once each time they are scored, and the results never."""
    assert (
        len(shuffles_with_column(shuffles, "v_at")),
        shuffles_with_column(shuffles, "error_da"),
    ) == (times, [])
