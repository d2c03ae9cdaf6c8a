"""Run one corpus job on a directory containing documents.parquet or pages.parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewmart.llm.credentials import secret_report
from viewmart.llm.line_frequency import document_quality
from viewmart.llm.main_text import page_main_text
from viewmart.llm.packing import packed_pieces
from viewmart.llm.personal_data import personal_data_report
from viewmart.llm.sentence_pieces import piece_round_trip
from viewmart.llm.sharding import document_shards
from viewmart.llm.simhash import simhash_components
from viewmart.llm.token_files import token_file_index
from viewmart.llm.weighted_sampling import document_fingerprints

JOBS = (
    page_main_text,
    document_quality,
    simhash_components,
    document_fingerprints,
    personal_data_report,
    secret_report,
    document_shards,
    packed_pieces,
    token_file_index,
    piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in the session configured by spark-submit, or in a local session."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m viewmart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:22} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument("data", help="folder of tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"viewmart {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    jobs[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
