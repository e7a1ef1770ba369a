"""Command-line interface. Each command calls a library function and takes the same arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatledger import catalog
from beatledger.changes import history, refresh, table
from beatledger.estimates import sampling, sketches
from beatledger.ingest import export, loading, release, repair
from beatledger.models import arrests, beat_groups, crime_types
from beatledger.quality import rules
from beatledger.reports import headers, incremental, jobs
from beatledger.session import build_session
from beatledger.sources.commits import load_existing_snapshot
from beatledger.sources.inbox import Inbox
from beatledger.streaming import exports, filings, follow_ups, incidents
from beatledger.streaming.runner import await_queries
from beatledger.trends import crosstabs

log = logging.getLogger("beatledger")

_READERS = {
    "update-type-totals": incremental.read_type_totals,
    "load": loading.read_loaded_incidents,
    "load-quarantine": loading.read_loaded_quarantine,
    "merge-updates": table.read_incidents,
    "refresh-reports": refresh.read_saved_reports,
    "stream-reports": exports.read_report_counts,
    "stream-load": exports.read_streamed_incidents,
    "stream-load-quarantine": exports.read_streamed_quarantine,
    "stream-upserts": incidents.read_upserted,
    "stream-corrected-counts": incidents.read_corrected_counts,
    "stream-rolling-weeks": filings.read_rolling_weeks,
    "stream-bursts": filings.read_block_bursts,
    "stream-follow-ups": follow_ups.read_follow_ups,
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query (see `list`) against the tables in a data directory."""
    queries = catalog.get_all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; `beatledger list` shows them all"
        )
    return queries[name](spark, data_dir)


def read_output(spark: SparkSession, job: str, root: str) -> DataFrame:
    """Read the latest committed output of the incremental command `job` under `root`."""
    if job not in _READERS:
        raise ValueError(f"the job must be one of {', '.join(_READERS)}")
    return _READERS[job](spark, root)


def print_retired(spark: SparkSession, root: str) -> None:
    """Print the directories under an output root that its latest commit no longer references."""
    for path in load_existing_snapshot(spark, root).retired_paths():
        print(path)


def print_queries() -> None:
    """Print the name and summary of every query."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:32}{_get_docstring_summary(query)}")


COMMANDS: dict[str, Callable] = {
    "list": print_queries,
    "query": run_query,
    "count-by-type": jobs.run_type_report,
    "count-by-location": jobs.run_location_report,
    "count-by-year": jobs.run_year_report,
    "count-by-arrest": jobs.run_arrest_report,
    "arrests-by-district": jobs.run_district_report,
    "count-by-field": jobs.run_field_report,
    "count-by-header": headers.count_by_header_name,
    "sample-then-full": jobs.run_sample_then_full,
    "run-all-reports": jobs.run_all_reports,
    "merge-counts": jobs.merge_count_files,
    "merge-reports": jobs.merge_report_roots,
    "update-type-totals": incremental.update_type_totals,
    "write-cube": crosstabs.write_cube,
    "draw-sample": sampling.write_sample_file,
    "summarise-cases": sketches.summarise_cases,
    "estimate-cases": sketches.estimate_cases,
    "load": loading.load_incidents,
    "repair-lines": repair.repair_lines,
    "latest-versions": loading.latest_versions,
    "export": export.export_incidents,
    "release": release.release_incidents,
    "validate": rules.validate_incidents,
    "create-table": table.create_incident_table,
    "merge-updates": table.merge_updates,
    "write-history": history.write_history,
    "save-reports": refresh.save_reports,
    "refresh-reports": refresh.refresh_reports,
    "train-arrest-model": arrests.train_arrest_model,
    "score-arrests": arrests.score_arrests,
    "backtest-arrests": arrests.backtest,
    "train-type-model": crime_types.train_type_model,
    "predict-types": crime_types.predict_types,
    "backtest-types": crime_types.backtest,
    "group-beats": beat_groups.group_beats,
    "stream-reports": exports.start_report_counts,
    "stream-load": exports.start_incident_load,
    "stream-upserts": incidents.start_upserts,
    "stream-corrected-counts": incidents.start_corrected_counts,
    "stream-rolling-weeks": filings.start_rolling_weeks,
    "stream-bursts": filings.start_block_bursts,
    "stream-follow-ups": follow_ups.start_follow_ups,
    "read": read_output,
    "retired": print_retired,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters.values()
    try:
        _output_result(
            command(
                *(_get_argument_value(parameter, args) for parameter in parameters)
            ),
            args,
        )
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="beatledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=40, help="rows to print otherwise"
            )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is SparkSession:
        return
    options = {}
    if annotation is DataFrame:
        options["help"] = "path of a Parquet table"
    elif annotation is Inbox:
        options["help"] = "folder into which files arrive"
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument("--poll-interval", help="keep running, such as '1 minute'")
    elif annotation is bool:
        options["action"] = "store_true"
    elif annotation in (int, int | None):
        options["type"] = int
    elif annotation == Sequence[str]:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **options)


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return _get_or_create_session()
    value = getattr(args, parameter.name)
    if parameter.annotation is DataFrame:
        return _get_or_create_session().read.parquet(value)
    if parameter.annotation is Inbox:
        return Inbox(value, args.files_per_batch, args.poll_interval)
    return value


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _output_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame):
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=60)
    elif isinstance(result, StreamingQuery):
        await_queries(result)
