"""Run a corpus job on the tables in a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from evenkeel.llm.jobs import JOBS
from evenkeel.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m evenkeel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
