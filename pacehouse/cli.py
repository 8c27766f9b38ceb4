"""Run the activity pipeline's jobs and query its tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacehouse.jobs import JOBS
from pacehouse.plans.adopt import adopt_accounts
from pacehouse.session import build_session
from pacehouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pacehouse").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    _output_result(
        JOBS[options.job](warehouse.spark, warehouse.source_dir, warehouse.root),
        options,
    )


def _run_sql(options: argparse.Namespace) -> None:
    _output_result(_open_warehouse(options).sql(options.statement), options)


def _import_accounts(options: argparse.Namespace) -> None:
    adopt_accounts(_open_warehouse(options), options.folder)


def _compact_tables(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    for name in options.tables:
        warehouse.compact(name)


def _list_superseded_paths(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    for name in warehouse.table_names():
        for path in warehouse.table(name).superseded():
            print(path)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(options.master, dict(options.conf)),
        options.source,
        options.warehouse,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--source", required=True, help="folder of the input tables; it is only read"
    )
    common_args.add_argument(
        "--warehouse", required=True, help="folder for everything that jobs write"
    )
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )

    parser = argparse.ArgumentParser(prog="pacehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[common_args, output_args], help="run a job"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.set_defaults(command=_run_job)

    sql = commands.add_parser(
        "sql", parents=[common_args, output_args], help="query the tables by name"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    adopt = commands.add_parser(
        "adopt",
        parents=[common_args],
        help="take over accounts that are kept as loose files",
    )
    adopt.add_argument("folder", help="holds one sub-folder per athlete id")
    adopt.set_defaults(command=_import_accounts)

    compact = commands.add_parser(
        "compact", parents=[common_args], help="merge the many small appends of tables"
    )
    compact.add_argument("tables", nargs="+", metavar="TABLE")
    compact.set_defaults(command=_compact_tables)

    superseded = commands.add_parser(
        "superseded",
        parents=[common_args],
        help="list the paths that are no longer read",
    )
    superseded.set_defaults(command=_list_superseded_paths)
    return parser
