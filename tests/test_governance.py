"""Tests for warehouse state after metadata loads, seeding and deletes. People and addresses are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array_size, lit

from docketlake.operators import constraints
from docketlake.plans.governance import retention, seeds, submissions, views
from docketlake.plans.governance.model import MODEL, get_all_distributions, get_entities
from docketlake.sources.schemas import ROW_KEYS
from docketlake.sources.warehouse import Warehouse
from tests.support import to_multiset, pairs, stopping_at_publish, table, values

NOW = datetime(2024, 2, 1)
PRIVACY = "Privacy Act of 1974"
CONDITION = {
    "policy_name": PRIVACY,
    "use_case": "Program service delivery",
    "condition_type": "level",
    "condition_text": "Totals only.",
}
SUBMISSION = {
    "submission_id": 1,
    "submitted_at": NOW,
    "source_identifier": "ferries",
    "title": "Ferry trips",
    "agency": {"name": "Harbor Office"},
    "steward": {
        "full_name": "Lum Odra",
        "email": "lum@harbor.example",
        "role_name": "Data Steward",
    },
    "distributions": [
        {"download_url": "https://harbor.example/trips.csv"},
        None,
        {"title": "no address"},
    ],
    "tags": [
        {"name": "ferry"},
        {"name": "FERRY"},
        {"name": "water", "tag_type": "theme"},
        {"name": None},
    ],
    "policies": [{"name": PRIVACY}, {"name": PRIVACY.lower()}],
    "markings": [{"name": "Public"}],
    "conditions": [{**CONDITION, "condition_value": "regional"}, CONDITION],
}


def test_submission_lifecycle_end_to_end(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert (
        seeds.insert_missing_seeds(warehouse, NOW).count(),
        seeds.insert_missing_seeds(warehouse, NOW).count(),
    ) == (18, 0)
    untitled = {**SUBMISSION, "submission_id": 2, "title": None}
    batch = table(spark, "metadata_submission", [SUBMISSION, SUBMISSION, untitled])
    with stopping_at_publish(1):
        submissions.apply(warehouse, batch, NOW, ["dataset"])
    assert get_entities(Warehouse(spark, tmp_path), "agency").isEmpty()

    submissions.apply(warehouse, batch, NOW)
    entry = views.dataset_catalog(warehouse).first()
    assert (entry.agency_name, entry.is_sensitive, entry.harvest_timestamp) == (
        "Harbor Office",
        False,
        NOW,
    )
    assert (entry.tags, entry.security_markings, entry.policies) == (
        ["ferry", "water"],
        ["Public"],
        [PRIVACY],
    )
    assert to_multiset(
        views.role_assignments(warehouse), "role_name", "full_name", "dataset_title"
    ) == {("Data Steward", "Lum Odra", "Ferry trips"): 1}
    assert to_multiset(
        views.uses_with_conditions(warehouse).select(array_size("conditions"))
    ) == {(None,): 4, (2,): 1}

    before = to_multiset(warehouse["governance_entity"]), to_multiset(
        warehouse["dataset"]
    )
    rerun_summary = submissions.summarize_changes(
        warehouse, submissions.apply(warehouse, batch, NOW)
    )
    rerun_inserts = pairs(
        rerun_summary.filter("inserted > 0"), "table_name", "inserted"
    )
    assert rerun_inserts == {"distribution": 1, "permissible_use_condition": 1}
    assert (
        to_multiset(warehouse["governance_entity"]),
        to_multiset(warehouse["dataset"]),
    ) == before
    assert values(warehouse["rejected_submissions"], "submission_id") == [2]
    for check in (
        constraints.broken_checks,
        constraints.repeated_keys,
        constraints.orphans,
    ):
        assert check(warehouse, MODEL).isEmpty()
    for name in ("governance_entity", "dataset_link", "distribution"):
        assert max(to_multiset(warehouse[name], ROW_KEYS[name]).values()) == 1

    retention.delete(warehouse, {"dataset": lit(True)})
    assert (
        get_all_distributions(warehouse).isEmpty()
        and warehouse["dataset_link"].isEmpty()
    )


def test_full_load_keeps_ids_unique_and_adds_no_constraint_violations(spark, data_root):
    warehouse = Warehouse.scratch(spark, data_root / "sf0.01")
    checks = (constraints.broken_checks, constraints.repeated_keys, constraints.orphans)
    before = [to_multiset(check(warehouse, MODEL)) for check in checks]
    submissions.apply(warehouse, warehouse["metadata_submission"], NOW)
    assert all(
        to_multiset(check(warehouse, MODEL)) <= violations
        for check, violations in zip(checks, before)
    )
    for name in ("governance_entity", "dataset", "dataset_link", "distribution"):
        assert max(to_multiset(warehouse[name], ROW_KEYS[name]).values()) == 1


@pytest.mark.parametrize(
    "job",
    [
        lambda warehouse: retention.clean_up(warehouse, NOW),
        lambda warehouse: retention.withdraw_policies(warehouse, "retention"),
    ],
    ids=["clean-up", "policies"],
)
def test_deletion_report_matches_persisted_changes(spark, data_root, job):
    warehouse = Warehouse.scratch(spark, data_root / "sf0.01")

    def take_snapshot():
        return {
            (name, row[0]): row
            for name in retention.DELETABLE_TABLES
            for row in warehouse[name].collect()
        }

    before = take_snapshot()
    orphans = to_multiset(constraints.orphans(warehouse, MODEL))
    deletion = job(warehouse)
    after = take_snapshot()
    removed = to_multiset(
        deletion.removed.filter("table_name <> 'distribution'"), "table_name", "row_key"
    )
    assert removed and set(removed) == before.keys() - after.keys()
    changed = {
        (key[1], old, new)
        for key, row in after.items()
        for old, new in zip(before[key], row)
        if old != new
    }
    assert changed == {
        (*reference, None)
        for reference in to_multiset(deletion.detached, "row_key", "old_value")
    }
    assert to_multiset(constraints.orphans(warehouse, MODEL)) <= orphans
    assert job(warehouse).removed.isEmpty()
