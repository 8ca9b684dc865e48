"""Debt affordability and settlement planning: ingest source files, build the layers and generate reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog import discover_jobs
from evenkeel.history.snapshots import compare_latest_snapshots, list_versions
from evenkeel.operators.stacking import union_all
from evenkeel.plans import run
from evenkeel.plans.indicators import monthly_report
from evenkeel.plans.ingest import Delivery, RefusedFilesError, ingest
from evenkeel.plans.layers import APPROVED_SUMMARY, control_totals, register_views
from evenkeel.plans.upkeep import arrange
from evenkeel.policy import FIRST_BATCH, REPORT_MONTH, SUBSISTENCE_FLOOR
from evenkeel.schema import DEBTS, PORTUGUESE_NAMES
from evenkeel.session import open_session, create_small_dataframe
from evenkeel.sources.deliveries import read_folder
from evenkeel.storage.store import Store
from evenkeel.storage.versions import UnknownVersionError

log = logging.getLogger(__name__)

# Parsers for job options whose type cannot be inferred from the default value.
_OPTION_TYPES = {
    "store_dir": str,
    "version": int,
    "month": date.fromisoformat,
    "floors": lambda text: [Decimal(floor) for floor in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for rejected files, failed checks or an unknown version."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    try:
        result = options.command(open_session(), options)
    except (RefusedFilesError, run.ChecksFailedError, UnknownVersionError) as exc:
        log.error("%s", exc)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline from source files to the validated monthly report."""
    store = Store(spark, options.store)
    delivery = _read_delivery(spark, options)
    return run.run_all(
        store, delivery, options.month, options.floor, strict=options.strict
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest and publish source files."""
    store = Store(spark, options.store)
    ingest(store, _read_delivery(spark, options), strict=options.strict)
    return list_versions(store.history(DEBTS)).orderBy("version_no")


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Republish the latest stored snapshots without reading any source files."""
    store = Store(spark, options.store)
    ingest(store)
    return list_versions(store.history(DEBTS)).orderBy("version_no")


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the layers from the published raw tables, stopping at the first layer that fails a check."""
    store = Store(spark, options.store)
    build = run.build_and_check if options.no_gate else run.build_behind_checks
    if violations := build(store, options.floor):
        raise run.ChecksFailedError(violations)
    return control_totals(store)


def _merge_late_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a late-arriving batch of debt files into the last run and show the cases that changed."""
    files = read_folder(spark, options.debts, options.batch)
    return run.add_late_batch(Store(spark, options.store), files, options.names)


def _sort_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sort the stored tables by key so that small late batches and micro-batches scan less data."""
    return create_small_dataframe(
        spark,
        arrange(Store(spark, options.store)).items(),
        "table_name string, sorted_by string",
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show one month of the latest summary that passed its checks."""
    return monthly_report(Store(spark, options.store)[APPROVED_SUMMARY], options.month)


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the previous and current debt snapshots."""
    return compare_latest_snapshots(Store(spark, options.store).history(DEBTS)).orderBy(
        "version_no"
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the stored layers."""
    register_views(Store(spark, options.store))
    return spark.sql(options.statement)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.job(
        spark,
        options.data,
        **{name: getattr(options, name) for name in options.keywords},
    )


def _read_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    batches = (
        read_folder(spark, path, f"lote_{batch_no:02d}")
        for batch_no, path in enumerate(options.debts, start=1)
    )
    return Delivery(
        read_folder(spark, options.forms, FIRST_BATCH),
        union_all(batches),
        options.names,
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(9))
    output, store, files, late_batch, names, floor, gate, month, statement = (
        parent_parsers
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=100, help="rows to print when there is no --output"
    )
    store.add_argument(
        "--store", required=True, help="folder on shared storage that holds the tables"
    )
    files.add_argument("--forms", required=True, help="CSV file, folder or pattern")
    files.add_argument(
        "--debts",
        required=True,
        nargs="+",
        help="JSON file, folder or pattern of each batch",
    )
    files.add_argument(
        "--strict",
        action="store_true",
        help="stop before writing if any file is refused",
    )
    late_batch.add_argument(
        "--debts", required=True, help="JSON file, folder or pattern"
    )
    late_batch.add_argument(
        "--batch", required=True, help="the label of the batch, such as lote_03"
    )
    names.add_argument(
        "--portuguese",
        dest="names",
        action="store_const",
        const=PORTUGUESE_NAMES,
        help="fields have Portuguese names",
    )
    floor.add_argument(
        "--floor", type=Decimal, default=SUBSISTENCE_FLOOR, help="the subsistence floor"
    )
    gate.add_argument(
        "--no-gate",
        action="store_true",
        help="replace all layers first and check them afterwards",
    )
    month.add_argument(
        "--month", type=date.fromisoformat, default=REPORT_MONTH, help="as YYYY-MM-DD"
    )
    statement.add_argument("statement")

    parser = argparse.ArgumentParser(prog="evenkeel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, parents in (
        ("run", _run, [files, names, floor, month]),
        ("ingest", _ingest, [files, names]),
        ("replay", _replay, []),
        ("build", _build, [floor, gate]),
        ("add", _merge_late_batch, [late_batch, names]),
        ("arrange", _sort_tables, []),
        ("report", _report, [month]),
        ("compare", _compare, []),
        ("sql", _sql, [statement]),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[store, *parents, output]
        )
        subparser.set_defaults(command=command)
    _add_job_subcommands(
        subparsers.add_parser(
            "job", help="Run any job on the tables of a data folder."
        ),
        output,
    )
    return parser


def _add_job_subcommands(
    parser: argparse.ArgumentParser, output_parser: argparse.ArgumentParser
) -> None:
    """Add a subcommand for each job, exposing its keyword-only arguments as options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, parents=[output_parser]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        keyword_defaults = job.__kwdefaults__ or {}
        for keyword, default in keyword_defaults.items():
            flag = f"--{keyword.replace('_', '-')}"
            if isinstance(default, bool):
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=_OPTION_TYPES.get(keyword, type(default)),
                    default=default,
                )
        subparser.set_defaults(
            command=_run_job, job=job, keywords=list(keyword_defaults)
        )
