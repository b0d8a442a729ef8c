"""Corpus pipeline: language filtering, near and substring deduplication, decontamination and BPE tokenization.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including
extra columns with any name. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import zlib
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from docketlake.llm.bpe import with_round_trip
from docketlake.llm.decontamination import find_benchmark_items
from docketlake.llm.language import learn_profiles, with_language
from docketlake.llm.near_duplicates import drop_near_duplicates
from docketlake.llm.queries import load_production_vocabulary, read_table
from docketlake.llm.repeats import with_repeats_removed
from docketlake.operators.frames import join_null_safe, materialize_with_cleanup
from docketlake.session import build_session, configure, temporary_scratch
from docketlake.sources.filesystem import Folder
from docketlake.sources.warehouse import Replace, Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's ``lang`` labels.

    A document's own ``lang`` may be null. Drops null texts, texts with no letters, and all rows if none is labeled.
    """
    profiles = learn_profiles(docs)
    return (
        with_language(_with_row_struct(docs), profiles)
        .filter("recognised")
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Keeps texts with no words and drops null ids."""
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and update ``n_chars``. Drops texts that lose all their words."""
    deduped = with_repeats_removed(
        _with_row_struct(docs).withColumn("row", col("row").withField("text", lit("")))
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every ``doc_id`` whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    matches = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return join_null_safe(
        docs, matches.select("doc_id").distinct(), ["doc_id"], "left_anti"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a hash of the decoded text. Null texts have no tokens."""
    tokenized = with_round_trip(docs, load_production_vocabulary())
    new_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return tokenized.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_pipeline(warehouse: Warehouse, data_dir: str) -> dict[str, int]:
    """Write each stage's output to a table named after the stage, and return the document count per stage.

    Completed stages are skipped, so an interrupted run resumes at its first unfinished stage. The input must
    not change between runs. Raises ``ValueError`` if the warehouse was initialized from a different folder.
    """
    spark = warehouse.spark
    docs = read_table(spark, data_dir, "documents")
    path_checksum = zlib.crc32(Folder(spark, data_dir).full_path().encode())
    if warehouse.counters.setdefault("corpus_origin", path_checksum) != path_checksum:
        raise ValueError(
            f"{warehouse.root} holds the stages of another corpus than {data_dir}."
        )
    doc_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        if name not in warehouse:
            with temporary_scratch(spark):
                warehouse.write(**{name: Replace(stage(spark, docs, data_dir))})
        docs = warehouse[name]
        doc_counts[name] = docs.count()
    return doc_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "warehouse", help="where the stages are kept; name it again to resume"
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), args.warehouse
    )
    for name, count in run_pipeline(warehouse, args.data_dir).items():
        print(f"{name}: {count}")


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a ``row`` struct that protects the original columns from being overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
