"""Command-line interface: ``python -m rentloom <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from rentloom.catalogue import JOBS
from rentloom.plans.refresh import STAGES
from rentloom.session import build_session
from rentloom.sources.store import TableStore

# Job parameters exposed as CLI options. Each is added only to the jobs that accept it.
_JOB_OPTIONS = {
    "run_id": {"help": "id of the run; give that of a broken run to continue it"},
    "stop_after": {
        "choices": STAGES,
        "help": "stage after which the first attempt stops",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "date that separates earlier from later loads or listings",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "load time to stamp on the rows (default: now)",
    },
    "start": {"type": datetime.fromisoformat, "help": "first load time to withdraw"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "first load time after those to withdraw",
    },
    "from_store": {
        "action": "store_true",
        "help": "read the stored layer before this job instead of --data",
    },
    "stored_model": {
        "action": "store_true",
        "help": "use the model in the store instead of training one",
    },
    "page_files": {
        "help": "folder of crawl-<id>/page-<number>.json files to read instead of listing_pages"
    },
    "extract_files": {
        "help": "Parquet hand-off file, or folder of them, to read instead of listing_extracts"
    },
    "table": {"help": "database table to append to"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its result or write it as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.store if getattr(args, "from_store", False) else args.data):
        parser.error("give --data, or --from-store with --store")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentloom").setLevel(logging.INFO)

    store_root = getattr(args, "store", None)
    # Published tables must outlive this process, so they need a persistent catalog.
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if store_root else {}
    spark = build_session(f"rentloom {args.job}", settings=spark_conf)
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_OPTIONS and value is not None
    }
    if store_root:
        job_kwargs["store"] = TableStore(spark, store_root, args.prefix)

    result_df = JOBS[args.job](spark, args.data, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentloom", description="Rental-listing warehouse and market analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            required="from_store" not in job_params,
            help="folder with the input tables",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it the result is shown",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to show (default: 20)"
        )
        if "store" in job_params:
            subparser.add_argument(
                "--store",
                help="root folder of the published tables; without it nothing is kept",
            )
            subparser.add_argument(
                "--prefix", default="", help="prefix of the namespaces in the catalog"
            )
        for option, option_kwargs in _JOB_OPTIONS.items():
            if option in job_params:
                subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        if "loaded_at" in job_params:
            subparser.set_defaults(loaded_at=datetime.now())
    return parser
