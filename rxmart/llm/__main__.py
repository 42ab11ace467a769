"""Run one text operator on a corpus folder, and save its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rxmart.llm import jobs
from rxmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    parser = argparse.ArgumentParser(prog="python -m rxmart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument(
            "corpus_dir", help="the folder with tables such as documents.parquet"
        )
        command.add_argument("output_dir", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
