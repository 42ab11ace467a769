"""Command-line interface: refresh a database, save its reports, or run one job on an extract."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rxmart.catalogue import all_jobs
from rxmart.plans.refresh import refresh
from rxmart.plans.summary import refresh_summary
from rxmart.reports.stakeholder import save_report_pack
from rxmart.session import build_session
from rxmart.settings import OWN_MANUFACTURER
from rxmart.sources.database import Database


def _open_database(args: argparse.Namespace) -> Database:
    return Database(build_session(), args.database, args.location)


def _cmd_refresh(args: argparse.Namespace) -> None:
    database = _open_database(args)
    written = refresh(args.landing_dir, database, args.only_stale, args.infer_types)
    print(f"{len(written)} tables written")
    refresh_summary(database).show(truncate=False)


def _cmd_reports(args: argparse.Namespace) -> None:
    database = _open_database(args)
    report_paths = save_report_pack(
        database, args.manufacturer, args.output_dir, args.format
    )
    print(*report_paths.values(), sep="\n")


def _cmd_unused(args: argparse.Namespace) -> None:
    for folder in _open_database(args).unused_folders():
        print(folder)


def _cmd_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    options = {"manufacturer": args.manufacturer} if args.manufacturer else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no manufacturer")
    result = job(build_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument(
        "--database", required=True, help="a schema, or catalog.schema"
    )
    db_parser.add_argument(
        "--location", help="its folder, if not under Spark's warehouse folder"
    )

    command = commands.add_parser(
        "refresh", parents=[db_parser], help="store all twenty tables"
    )
    command.add_argument("landing_dir", help="the folder with the seven feeds")
    command.add_argument(
        "--only-stale",
        action="store_true",
        help="skip finished tables whose inputs are unchanged",
    )
    command.add_argument(
        "--infer-types",
        action="store_true",
        help="infer column types instead of declaring them",
    )
    command.set_defaults(action=_cmd_refresh)

    command = commands.add_parser(
        "reports", parents=[db_parser], help="save the nine reports"
    )
    command.add_argument("output_dir")
    command.add_argument("--manufacturer", default=OWN_MANUFACTURER)
    command.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    command.set_defaults(action=_cmd_reports)

    command = commands.add_parser(
        "unused",
        parents=[db_parser],
        help="list the old table versions that may be deleted",
    )
    command.set_defaults(action=_cmd_unused)

    command = commands.add_parser("jobs", help="list the jobs that can be run")
    command.set_defaults(action=_cmd_jobs)

    command = commands.add_parser("run", help="run one job")
    command.add_argument("job", choices=all_jobs(), metavar="job")
    command.add_argument(
        "data_dir", help="a Parquet extract, or a refreshed database's folder"
    )
    command.add_argument("--manufacturer")
    command.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    command.set_defaults(action=_cmd_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    args.action(args)
