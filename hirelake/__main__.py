"""Run a job of the vacancy warehouse."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from hirelake.catalog import jobs
from hirelake.session import build_session

# argparse settings for the optional job parameters.
_OPTIONS = {
    "output_dir": {
        "help": "folder of the job's tables (default: new, in spark.checkpoint.dir)"
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "only these days (yyyy-MM-dd)",
    },
    "months": {"type": int, "nargs": "+", "help": "only these months (yyyyMM)"},
    "sources": {"nargs": "+", "help": "only these sites"},
    "request_id": {"type": int, "help": "only this request"},
    "since": {
        "type": date.fromisoformat,
        "help": "the day that divides old rows from new ones",
    },
    "topics": {"type": int, "help": "how many topics to look for"},
    "every_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s - %(name)s - %(levelname)s - %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
