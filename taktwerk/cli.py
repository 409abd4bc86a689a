"""Run the factory and purchasing jobs from the command line."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from taktwerk.jobs.cycle_extraction import CycleJob, reconcile, run_cycle_job
from taktwerk.jobs.duration_trim import trim_folder
from taktwerk.jobs.exports import AUDIT_TIME_COLUMNS, export_column_list, export_site
from taktwerk.jobs.feature_catalog import DEFAULT_ROW_LIMIT, build_catalog, read_catalog
from taktwerk.jobs.file_intake import read_ledger
from taktwerk.jobs.folder_reports import audit_folder, plan_next_run
from taktwerk.jobs.prediction import predict_feature, predict_holdout
from taktwerk.jobs.sql_export import (
    FAILED,
    STANDARD_EXTRACTS_DIR,
    export_queries,
    register_views,
)
from taktwerk.jobs.takeover import LegacyStateFiles, migrate_legacy_state
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.trim import QuantileBand
from taktwerk.runtime.session import build_session, create_local_dataframe
from taktwerk.sources.csv_files import read_csv, write_csv
from taktwerk.sources.measurement_csv import MeasurementExport, read_measurement_csv
from taktwerk.sources.series_files import PLANT_ENCODING
from taktwerk.sources.state import CorruptStateError, StateStore
from taktwerk.sources.tables import read_table
from taktwerk.streaming.logger_files import stream_cycle_job

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 on invalid input or state, or partial failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(f"taktwerk {args.command}"), args) or 0
    except (ValueError, FileNotFoundError, FileExistsError, CorruptStateError) as error:
        log.error("%s", error)
        return 1


def _extract_cycles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new logger files into cycle-time files."""
    result = run_cycle_job(spark, *_read_job(spark, args.settings))
    log.info("finished run %s", result.run_no or "without new files")


def _stream_cycles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run cycle extraction as a streaming query over the logger directory."""
    stream_cycle_job(
        spark, *_read_job(spark, args.settings), args.interval
    ).awaitTermination()


def _migrate_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a cycle job from legacy state files and run it once."""
    legacy_files = LegacyStateFiles(
        args.open_starts, args.last_levels, args.processed_paths
    )
    if not migrate_legacy_state(spark, *_read_job(spark, args.settings), legacy_files):
        log.info("the job has state of its own, so the saved files are not read")
    _extract_cycles(spark, args)


def _write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a cycle job report: file audit, pending files, totals or superseded state."""
    job, pair_map = _read_job(spark, args.settings)
    if args.kind == "audit":
        report = audit_folder(spark, job.source, pair_map)
    elif args.kind == "pending":
        ledger = read_ledger(StateStore(spark, job.state_dir))
        report = plan_next_run(spark, job.source, ledger, job.guards)
    elif args.kind == "superseded":
        store = StateStore(spark, job.state_dir)
        superseded_paths = [*store.superseded(), *store.superseded_commits()]
        report = create_local_dataframe(
            spark, [(path,) for path in superseded_paths], "path string"
        )
    else:
        report = reconcile(spark, job)
    write_csv(report, args.output)


def _trim_durations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep durations strictly between their daily quantile bounds."""
    trim_folder(
        spark,
        args.input,
        args.output,
        QuantileBand(args.lower, args.upper),
        args.encoding,
    )


def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a measurement export and write a catalog of usable columns."""
    export = _read_export(spark, args)
    build_catalog(
        export, _read_table(spark, args.process), args.output, args.row_limit or None
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the predicted distribution of a target measurement at the given input values."""
    export = _read_export(spark, args)
    catalog = read_catalog(spark, args.catalog)
    distributions = predict_feature(
        export, catalog, args.x, args.y, args.at, args.alpha
    )
    write_csv(distributions.orderBy("x", "y"), args.output)


def _predict_holdout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit on a random training split of a measurement export and predict the holdout set."""
    export = _read_export(spark, args)
    predict_holdout(export, args.x, args.y, args.output, args.seed, args.train_share)


def _export_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the SQL files in a directory and write each result as CSV."""
    if args.tables:
        register_views(spark, args.tables)
    results_df = export_queries(
        spark, args.queries, args.output, args.time_columns, args.zone
    )
    return 0 if results_df.filter(results_df.status == FAILED).isEmpty() else 1


def _export_site(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the purchasing views filtered to one delivery site."""
    records = read_table(spark, args.tables, "purchase_records")
    export_site(records, args.site, args.output, zone=args.zone)


def _list_columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table's column names in schema order."""
    table = (
        read_table(spark, args.tables, args.table)
        if args.tables
        else spark.table(args.table)
    )
    export_column_list(table, args.output)


def _read_job(spark: SparkSession, path: str) -> tuple[CycleJob, PairMap]:
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    if "pair_map" not in settings:
        raise ValueError(f"{path} does not name a pair_map")
    pair_map_path = settings.pop("pair_map")
    return CycleJob.from_settings(settings), PairMap.from_frame(
        _read_table(spark, pair_map_path)
    )


def _read_export(spark: SparkSession, args: argparse.Namespace) -> MeasurementExport:
    multi_line = not args.single_line
    return read_measurement_csv(
        spark, args.measurements, args.encoding, multi_line=multi_line
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path) if path.endswith(".parquet") else read_csv(spark, path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taktwerk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    arg_help = {
        "settings": "TOML file with the cycle job's settings",
        "input": "folder of cycle-time files",
        "output": "folder whose earlier output is replaced",
        "measurements": "CSV file, or folder of files, of the measurement export",
        "process": "UTF-8 CSV or Parquet table with the columns machine and number",
        "catalog": "folder written by the catalog command",
        "tables": "folder of <name>.parquet tables",
        "site": "the delivery site, spelled exactly",
        "table": "name of the table",
    }

    def add_command(name: str, handler: Callable, *positionals: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=arg_help[positional])
        return subparser.add_argument

    def add_export_options(add_option: Callable) -> None:
        add_option("--encoding", default="utf-8")
        add_option(
            "--single-line",
            action="store_true",
            help="no cell spans lines, so split the files",
        )

    def add_model_options(add_option: Callable) -> None:
        add_option("--x", required=True, help="full header of the input")
        add_option("--y", required=True, help="full header of the target")
        add_export_options(add_option)

    add_command("extract-cycles", _extract_cycles, "settings")

    add_option = add_command("stream-cycles", _stream_cycles, "settings")
    add_option(
        "--interval", help='keep running and look for files this often, e.g. "1 minute"'
    )

    add_option = add_command("take-over", _migrate_state, "settings")
    add_option(
        "--open-starts",
        required=True,
        help="CSV of Name, TIME, IO, or a folder of them",
    )
    add_option(
        "--last-levels",
        required=True,
        help="CSV of the last sample, or a folder of them",
    )
    add_option(
        "--processed-paths",
        required=True,
        help="JSON list of files, or a folder of them",
    )

    add_option = add_command("report", _write_report, "settings", "output")
    add_option(
        "--kind", choices=("audit", "pending", "totals", "superseded"), required=True
    )

    add_option = add_command("trim", _trim_durations, "input", "output")
    add_option("--lower", type=float, default=QuantileBand.lower, help="lower quantile")
    add_option("--upper", type=float, default=QuantileBand.upper, help="upper quantile")
    add_option("--encoding", default=PLANT_ENCODING)

    add_option = add_command(
        "catalog", _build_catalog, "measurements", "process", "output"
    )
    add_option(
        "--row-limit",
        type=int,
        default=DEFAULT_ROW_LIMIT,
        help="rows to look at; 0 for all",
    )
    add_export_options(add_option)

    add_option = add_command("predict", _predict, "measurements", "catalog", "output")
    add_model_options(add_option)
    add_option("--at", type=float, nargs="+", required=True, help="values of the input")
    add_option("--alpha", type=float, default=1.0, help="smoothing")

    add_option = add_command("holdout", _predict_holdout, "measurements", "output")
    add_model_options(add_option)
    add_option("--seed", type=int, default=0)
    add_option("--train-share", type=float, default=0.9)

    add_option = add_command("export-sql", _export_sql, "output")
    add_option(
        "--queries", default=f"file:{STANDARD_EXTRACTS_DIR}", help="folder of SQL files"
    )
    add_option(
        "--tables", help=f"{arg_help['tables']} to offer besides the session's catalog"
    )
    add_option(
        "--time-columns",
        nargs="*",
        default=AUDIT_TIME_COLUMNS,
        help="printed to milliseconds",
    )
    add_option("--zone", default="UTC", help="time zone of the printed audit times")

    add_option = add_command("export-site", _export_site, "tables", "site", "output")
    add_option("--zone", default="UTC", help="time zone of the printed audit times")

    add_option = add_command("list-columns", _list_columns, "table", "output")
    add_option(
        "--tables", help=f"{arg_help['tables']}; by default the session's catalog"
    )
    return parser
