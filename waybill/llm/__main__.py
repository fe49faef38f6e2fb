"""Run one corpus job from the command line: `python -m waybill.llm JOB SOURCE RESULT`."""

import argparse
from collections.abc import Sequence

from waybill.llm.queries import JOBS
from waybill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result to a new Parquet directory."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="waybill.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("source", help="the folder of the input tables")
    parser.add_argument("result", help="a new Parquet folder for the result")
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit has not chosen one"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
