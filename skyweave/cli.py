"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from skyweave.jobs import all_jobs
from skyweave.session import build_session
from skyweave.sources.writing import write_folders
from skyweave.streaming.feeds import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments, and save or preview its result."""
    jobs = all_jobs()
    summaries = (
        f"  {name:<29}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="skyweave",
        description="Cross-match and join sky surveys on Spark.",
        epilog="\n".join(["jobs:", *summaries]).replace("%", "%%").replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        metavar="name=value",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless it is configured elsewhere"
    )
    args = parser.parse_intermixed_args(argv)

    job = jobs[args.job]
    settings = dict(args.settings)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown := settings.keys() - job_params:
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown)}; it takes {', '.join(job_params) or 'none'}"
        )
    if "pace" in settings:
        settings["pace"] = Pace(**settings["pace"])

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyweave").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **settings)
    if args.save:
        write_folders(result_df, args.save)
    else:
        result_df.show()


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` argument, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
