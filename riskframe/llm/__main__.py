"""Run one corpus job over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from riskframe.llm.jobs import JOBS
from riskframe.session import build_session
from riskframe.sources.tables import table_path, write_table


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m riskframe.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--out", required=True, help="the folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(args.master), args.data)
    n_rows = write_table(result_df, args.out, args.job).count()
    print(f"Wrote {n_rows} rows to {table_path(args.out, args.job)}")


if __name__ == "__main__":
    main()
