"""Test classifier accuracy on held-out data and prediction invariance."""

import pytest
from pyspark.sql.functions import col, when

from docketlake.functions.hashing import sample_bucket
from docketlake.operators.classifier import TEST_PERCENT, classify
from docketlake.operators.frames import constant_table
from docketlake.plans.catalog import inventory
from docketlake.plans.catalog.learning import predict_tags
from docketlake.plans.court.learning import suggest_categories
from docketlake.registry import QUERIES
from docketlake.sources.tables import TableFolder
from tests.support import to_multiset, pairs, table


@pytest.mark.parametrize(
    ("query", "label", "predicted", "accuracy"),
    [
        ("learn_case_category", "label", "predicted", 0.8),
        ("learn_column_sensitivity", "steward_tag", "predicted_tag", 0.85),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, predicted, accuracy):
    rows = QUERIES[query](spark, str(data_root / "sf0.01")).collect()
    held_out_matches = [
        row[label] == row[predicted] for row in rows if row.split == "test"
    ]
    assert len(held_out_matches) >= 50 and sum(held_out_matches) >= accuracy * len(
        held_out_matches
    )
    assert {row[predicted] for row in rows} <= {
        row[label] for row in rows if row.split == "train"
    }
    assert all(
        0 < row.confidence <= 1 and (row.split == "unlabelled") == (row[label] is None)
        for row in rows
    )


def test_predictions_are_independent_of_test_labels_and_partitioning(spark, data_root):
    crawl_df = inventory.latest_crawl(
        TableFolder(spark, data_root / "sf0.01")["catalog_inventory"]
    )
    is_held_out = sample_bucket("asset") < TEST_PERCENT
    relabelled_df = crawl_df.withColumn(
        "steward_tag", when(is_held_out, "x").otherwise(col("steward_tag"))
    )
    columns = ["asset", "column_name", "predicted_tag", "confidence"]
    assert to_multiset(predict_tags(crawl_df), *columns) == to_multiset(
        predict_tags(relabelled_df.repartition(5)), *columns
    )


@pytest.mark.parametrize(
    ("split", "outcome"), [("test", (None, None)), ("train", ("a", 1.0))]
)
def test_classify_handles_zero_or_one_training_class(spark, split, outcome):
    schema = "split string, label string, tokens array<string>"
    df = constant_table(spark, [(split, "a", ["x"]), ("unlabelled", None, [])], schema)
    assert to_multiset(
        classify(df, "label", penalty=1.0), "predicted", "confidence"
    ) == {outcome: 2}


def test_suggests_categories_for_missing_and_malformed_inputs(spark):
    # The names and the truncated JSON are synthetic test data.
    labelled_cases = [
        ("Loan", "Vexel Funding vs. A"),
        ("Tenant", "Quay Rentals vs. B"),
    ] * 20
    rows = [
        {"id": str(n), "case_type": case_type, "caption": caption}
        for n, (case_type, caption) in enumerate(labelled_cases)
    ]
    rows += [
        {"case_type": "Dual", "plaintiff": '[{"Name":"Orn Rentals'},
        {"caption": "ODRA FUNDING"},
        {},
    ]
    lookup_rows = [
        {"case_type": t, "subtype": s}
        for t, s in [("Loan", "D"), ("Tenant", "E"), ("Dual", "D"), ("Dual", "X")]
    ]
    source_df = table(
        spark,
        "source_data",
        [{"source_id": source_id, **row} for source_id, row in enumerate(rows)],
    )
    suggestions_df = suggest_categories(
        source_df, table(spark, "case_types", lookup_rows)
    )
    predictions = pairs(
        suggestions_df.filter("split = 'unlabelled'"), "source_id", "predicted"
    )
    assert (predictions[40], predictions[41]) == ("EVICTION", "DEBT") and predictions[
        42
    ] in ("DEBT", "EVICTION")


def test_rare_token_determines_label_despite_many_common_tokens(spark):
    common_tokens = [f"common{i}" for i in range(3000)]
    rows = [
        (split, label, [*common_tokens, f"rare {label}"])
        for label in "ab"
        for split in ("train", "test")
    ]
    tokens_df = constant_table(
        spark, rows, "split string, label string, tokens array<string>"
    )
    assert to_multiset(
        classify(tokens_df, "label", penalty=0.1), "label", "predicted"
    ) == {("a", "a"): 2, ("b", "b"): 2}
