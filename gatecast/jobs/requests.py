"""Run the evaluation using the positional arguments passed by the scheduler.

    0      process id           6, 7    first and last day of the documents
    1      environment          8 - 10  unused
    2, 3   master, deploy mode  11      meter data changed since
    4, 5   first and last hour  12      optional debug flag, "1" or "true"

Timestamps use the format 2024-03-18T00:00:00.000Z. Master and deploy mode are handled by
spark-submit and ignored here.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from gatecast.functions.ranges import TimeRange, parse_instant
from gatecast.jobs.environment import Environment
from gatecast.jobs.runlog import RunEntry, now
from gatecast.jobs.scheduled import RunParameters, run

log = logging.getLogger(__name__)

Arguments = Sequence[str | None]

REQUIRED_ARGUMENTS = 12


class InvalidRequest(ValueError):
    """Raised when request arguments are missing or malformed."""


def parse_arguments(args: Arguments) -> RunParameters:
    """Parse the arguments into run parameters; raise InvalidRequest if they are invalid."""
    if len(args) < REQUIRED_ARGUMENTS:
        raise InvalidRequest(
            f"{REQUIRED_ARGUMENTS} arguments are needed, not {len(args)}"
        )
    try:
        return RunParameters(
            forecasts=TimeRange.parse(args[4], args[5]).whole_seconds(),
            documents=TimeRange.parse(args[6], args[7]),
            metered_since=parse_instant(args[11]),
            debug=_is_debug_enabled(args),
        )
    except ValueError as error:
        raise InvalidRequest(str(error)) from error


def handle_request(environment: Environment, request_id: int, args: Arguments) -> None:
    """Validate, run and log a request. Exceptions are logged and re-raised."""
    run_log = environment.run_log
    entry = RunEntry(
        request_id, process_id=args[0] if args else None, debug=_is_debug_enabled(args)
    )
    run_log.record(entry)
    try:
        parameters = parse_arguments(args)
        counts = run(environment.tables, environment.results, parameters)
    except Exception as error:
        run_log.record_error(entry, error)
        _log_run_end(
            environment, replace(entry, status="failed", error_text=repr(error))
        )
        raise
    _log_run_end(environment, replace(entry, status="ok", **asdict(counts)))


def handle_queue(environment: Environment) -> None:
    """Collect the small request queue and process it in order, continuing past invalid requests."""
    for request_id, args in environment.tables.job_requests.orderBy(
        "request_id"
    ).collect():
        try:
            handle_request(environment, request_id, args)
        except InvalidRequest as error:
            log.warning("request %d was refused: %s", request_id, error)


def _log_run_end(environment: Environment, entry: RunEntry) -> None:
    """Log the end of a run, even if counting the result table's rows fails."""
    try:
        entry = replace(entry, table_rows=environment.results.count())
    finally:
        environment.run_log.record(replace(entry, ended=now()))


def _is_debug_enabled(args: Arguments) -> bool:
    flag = args[REQUIRED_ARGUMENTS] if len(args) > REQUIRED_ARGUMENTS else None
    return flag is not None and flag.lower() in ("1", "true")
