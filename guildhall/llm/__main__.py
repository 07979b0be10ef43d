"""Entry point for ``python -m guildhall.llm``: run one corpus operator on a full input table."""

from argparse import ArgumentParser
from collections.abc import Sequence

from guildhall.cli import add_jobs, run_job
from guildhall.llm import queries

JOBS = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.token_round_trip,
    queries.document_token_counts,
    queries.nearest_embeddings,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "guildhall.llm", description="Corpus preparation jobs on Spark."
    )
    add_jobs(parser, JOBS)
    run_job(parser, argv)


if __name__ == "__main__":
    main()
