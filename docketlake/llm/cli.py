"""Apply a text operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docketlake.llm import queries
from docketlake.session import build_session, temporary_scratch
from docketlake.sources.filesystem import Folder

COMMANDS = {
    "near-duplicates": queries.near_duplicates,
    "importance-sample": queries.importance_sample,
    "cut-repeats": queries.texts_without_repeats,
    "contamination": queries.benchmark_contamination,
    "quality": queries.quality_verdicts,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "urls": queries.url_verdicts,
    "format-chats": queries.formatted_conversations,
    "tokenize": queries.token_ids,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m docketlake.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("data_dir", help="the folder of <table>.parquet")
        command.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # Fail fast: Spark would only reject an existing output path after the operator has scanned the corpus.
    if Folder(spark, args.output).exists():
        raise SystemExit(f"error: {args.output} exists already.")
    with temporary_scratch(spark):
        COMMANDS[args.command](spark, args.data_dir).write.parquet(args.output)
