"""Command-line interface for the corpus jobs: ``python -m rentloom.llm <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rentloom.llm import jobs
from rentloom.session import build_session

JOBS = (
    jobs.near_duplicates,
    jobs.document_quality,
    jobs.chat_examples,
    jobs.exact_duplicates,
    jobs.token_file_round_trip,
    jobs.page_archive_round_trip,
    jobs.document_toxicity,
    jobs.benchmark_contamination,
    jobs.repeated_passages,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rentloom.llm", description="Preparation of training corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with the input tables",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder",
                help="new folder for the files; without it they are not kept",
            )
        subparser.set_defaults(job=job)

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    job(build_session(f"rentloom {job.__name__}"), **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
