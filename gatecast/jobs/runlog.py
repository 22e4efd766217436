"""Run and error logs, stored as one small JSON file per entry and read as tables."""

import json
import traceback
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators.ranking import top_rows
from gatecast.sources import files

_RUNS_SCHEMA = """
    request_id bigint, process_id string, debug boolean, status string, rows_deleted bigint,
    rows_written bigint, table_rows bigint, error_text string, started timestamp, ended timestamp
"""
_ERRORS_SCHEMA = "request_id bigint, process_id string, raised timestamp, message string, trace string"


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class RunEntry:
    """The state of a run. Its status starts as `running` and ends as `ok` or `failed`."""

    request_id: int
    process_id: str | None
    debug: bool
    status: str = "running"
    rows_deleted: int = 0
    rows_written: int = 0
    table_rows: int | None = None
    error_text: str | None = None
    started: datetime = field(default_factory=now)
    ended: datetime | None = None


class RunLog:
    """An append-only run log. A killed run writes no final entry, so it stays `running`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def record(self, entry: RunEntry) -> None:
        """Append the current state of a run."""
        self._add("runs", asdict(entry))

    def record_error(self, entry: RunEntry, error: Exception) -> None:
        """Log the exception that ended a run, with its traceback."""
        record = {
            "request_id": entry.request_id,
            "process_id": entry.process_id,
            "raised": now(),
            "message": str(error),
            "trace": "".join(traceback.format_exception(error)),
        }
        self._add("errors", record)

    def runs(self) -> DataFrame:
        """Return the latest state of each request."""
        latest_first = [F.desc("started"), F.desc_nulls_last("ended")]
        return top_rows(
            self._read("runs", _RUNS_SCHEMA), ["request_id"], latest_first, 1
        ).drop("place")

    def errors(self) -> DataFrame:
        """Return all recorded errors."""
        return self._read("errors", _ERRORS_SCHEMA)

    def _add(self, log_type: str, record: dict[str, object]) -> None:
        payload = json.dumps(record, default=datetime.isoformat)
        files.create_text(
            self._spark, f"{self._path}/{log_type}/{uuid4().hex}.json", payload
        )

    def _read(self, log_type: str, schema: str) -> DataFrame:
        files.make_folder(self._spark, f"{self._path}/{log_type}")
        return self._spark.read.schema(schema).json(
            f"{self._path}/{log_type}", mode="FAILFAST"
        )
