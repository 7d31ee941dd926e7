"""Command-line interface for the corpus preprocessing jobs."""

import argparse
from collections.abc import Sequence

from starmart.llm import queries
from starmart.runtime import build_session

_JOBS = (
    queries.archive_pages,
    queries.filter_urls,
    queries.score_quality,
    queries.score_toxicity,
    queries.fingerprint_documents,
    queries.group_near_duplicates,
    queries.trim_repeated_passages,
    queries.search_embeddings,
    queries.encode_and_decode,
    queries.pack_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet. Existing output is never overwritten."""
    args = _parser().parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of tables")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        subparser.set_defaults(job=job)
    return parser
