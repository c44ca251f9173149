"""Command-line interface for the corpus jobs: `python -m wardflow.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardflow.llm import jobs, warc
from wardflow.session import build_session
from wardflow.sources.tables import save_table
from wardflow.sources.workspace import scratch

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_id,
        jobs.exact_dedup,
        jobs.line_dedup,
        jobs.near_dedup,
        jobs.benchmark_contamination,
        jobs.personal_data,
        jobs.toxicity,
        jobs.token_counts,
        jobs.best_fit_packing,
        jobs.training_sequences,
    )
}
NORMALISE_COMMAND = "normalise_archives"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and save its result."""
    parser = argparse.ArgumentParser(
        "wardflow.llm", description="Prepare a training corpus."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("job", choices=[*JOBS, NORMALISE_COMMAND])
    parser.add_argument(
        "source", help="corpus folder, or a folder or pattern of web archives"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch():
        if args.job == NORMALISE_COMMAND:
            archives = warc.list_archives(spark, args.source)
            result_df = warc.normalise_archives(archives, args.output)
        else:
            result_df = save_table(JOBS[args.job](spark, args.source), args.output)
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
