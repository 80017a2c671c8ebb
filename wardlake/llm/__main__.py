"""Command-line entry point: ``python -m wardlake.llm <job> --data <folder> [--output <table>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wardlake.llm.jobs import JOBS
from wardlake.session import build_session
from wardlake.sources.store import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, optionally save its result, and show the first rows."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m wardlake.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument("--output", help="location of a table to save the result in")
    args = parser.parse_args(argv)

    spark = build_session(f"wardlake {args.job}")
    result_df = jobs[args.job](spark, args.data)
    if args.output:
        table = StoredTable(spark, args.output)
        table.replace(result_df)
        result_df = table.read()
    result_df.show()


if __name__ == "__main__":
    main()
