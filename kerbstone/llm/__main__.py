"""Run one of the corpus jobs and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kerbstone.cli import add_job_commands, run_command
from kerbstone.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.document_licenses,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.whitened_embeddings,
    queries.dataset_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = argparse.ArgumentParser(prog="kerbstone.llm", description=__doc__)
    add_job_commands(
        parser.add_subparsers(metavar="JOB", required=True).add_parser, JOBS
    )
    run_command(parser, argv)


if __name__ == "__main__":
    main()
