"""Tests for governance reports and checks, using a small synthetic warehouse and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from docketlake.plans.governance import glossary, key_audit, views
from docketlake.registry import QUERIES
from docketlake.sources.warehouse import Replace, Warehouse
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    to_multiset,
    pairs,
    make_records,
    table,
    write_all_tables,
)

DAY = datetime(2024, 1, 2)
HOUR = timedelta(hours=1)

ENTITIES = make_records(
    "entity_id kind name parent_id requires_approval approval_authority classification_level",
    ("ag", "agency", "Courts", None, None, None, None),
    ("p1", "policy", "Privacy", None, None, None, None),
    ("p2", "policy", "PRIVACY", None, None, None, None),
    ("u1", "permissible_use", "Research", "p1", True, "Owner", None),
    ("u2", "permissible_use", "Audit", "ag", True, "Chair", None),
    ("u3", "permissible_use", "Listing", "p1", None, "Nobody", None),
    ("high", "security_marking", "Secret", None, None, None, "high"),
    ("low", "security_marking", None, None, None, None, "low"),
    ("role", "governance_role", "data owner", None, None, None, None),
    ("term", "glossary_term", "Docket", "role", None, None, None),
    created_at=DAY,
    updated_at=DAY,
    policy_type="privacy",
)
FILES = [
    {"distribution_id": "f", "created_at": DAY},
    {"distribution_id": "f"},
    {"created_at": DAY},
    None,
]
DATASETS = make_records(
    "dataset_id title source_identifier agency_id distributions",
    ("a", "A", "same", "ag", FILES),
    ("b", "B", "same", "p1", None),
    ("c", "C", "", None, None),
    ("d", None, None, None, None),
    created_at=DAY,
    updated_at=DAY,
    harvest_timestamp=DAY,
    is_sensitive=False,
)
LINKS = make_records(
    "link_id kind dataset_id entity_id",
    ("l1", "policy", "a", "p1"),
    ("l2", "policy", "a", "p1"),
    ("l3", "permissible_use", "a", "u2"),
    ("l4", "permissible_use", "gone", "u2"),
    ("l5", "security_marking", "b", "high"),
    ("l6", "security_marking", "a", "low"),
    ("l7", "policy", None, "p2"),
    assigned_on=DAY,
    condition_type="t",
    condition_text="x",
)
AUDIT = make_records(
    "record_id kind dataset_id actor status linked_id recorded_on",
    ("d1", "decision", None, "Owner", "approval", "r9", DAY + HOUR),
    ("d2", "decision", None, None, "approval", "d1", DAY + 2 * HOUR),
    ("d3", "decision", None, "Owner", " Denial", None, DAY - HOUR),
    ("r1", "request", "a", "ann", " APPROVED ", "d1", DAY),
    ("r2", "request", "a", "ann", "approved", "d2", DAY),
    ("r3", "request", "a", "ann", "approved", "d3", DAY),
    ("r4", "request", "a", "ann", "approved", "r1", DAY),
    ("r5", "request", "b", "ann", "approved", "d1", DAY),
    ("r6", "request", "gone", None, "approved", None, DAY),
    ("r8", "request", "a", "ann", "pending", None, DAY),
    ("r9", "request", "a", "ann", "Pending", None, DAY - timedelta(seconds=1)),
    detail="why",
)
EDGES = ["ab", "ab", "bc", "cb", "cc", "cx", "xd"]
LINEAGE = make_records(
    "dataset_lineage_id upstream_dataset_id downstream_dataset_id",
    *[(f"e{n}", *edge) for n, edge in enumerate(EDGES)],
)
REQUESTS = make_records(
    "request_id dataset_id direction max_depth",
    (1, "b", "both", None),
    (2, "b", "downstream", 1),
    (3, "x", "upstream", 2),
    (4, "x", "upstream", 2),
    (5, "a", "downstream", 0),
    (6, "a", "Downstream", None),
    (7, None, "both", None),
    (8, "x", "downstream", 2**31 - 1),
)
SUBMISSIONS = make_records(
    "submission_id policies steward",
    *[(1, [{"name": "Privacy"}, {"name": "Privacy"}, None], {"role_name": "Clerk"})]
    * 2,
    (2, [{"name": " privacy"}, {"name": "Privacy"}, {"name": None}], None),
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_all_tables(
        tmp_path_factory.mktemp("governance"),
        governance_entity=ENTITIES,
        dataset=DATASETS,
        dataset_link=LINKS,
        access_audit=AUDIT,
        dataset_lineage=LINEAGE,
        lineage_request=REQUESTS,
        metadata_submission=SUBMISSIONS,
        case_types=make_records("case_type subtype", ("Loan", "D")),
        file_load_metadata=make_records(
            "load_id file_name load_status", (1, "a", "Completed"), (2, "b", None)
        ),
        source_data=make_records(
            "source_id load_id id case_type",
            (1, 1, " +7 ", "Loan"),
            (2, 3, "7", "Loan"),
            (3, None, None, "Loan"),
            (4, 1, str(2**63), "Loan"),
            (5, 1, "8", "Tort"),
            court_system="CIVIL",
            defendant="[{}, {}]",
        ),
    )


@pytest.fixture
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


def test_resolve_submitted_names(run):
    assert_rows(
        run("resolve_submitted_names"),
        ("policy", "Privacy", 2, "p1", None),
        ("policy", " privacy", 1, None, "p1"),
        ("governance_role", "Clerk", 1, None, None),
    )


def test_permissible_use_conditions(run):
    assert_rows(
        run("permissible_use_conditions").select(
            "permissible_use_id", "policy_name", "dataset_id", "condition_type"
        ),
        ("u1", "Privacy", None, None),
        ("u2", None, "a", "t"),
        ("u2", None, "gone", "t"),
        ("u3", "Privacy", None, None),
    )


def test_condition_digests_match_only_for_same_conditions_in_any_order(spark):
    conditions_by_use = {
        "u": ["ab", "cd"],
        "reordered": ["cd", "ab"],
        "twice": ["ab", "ab"],
        "other twice": ["cd", "cd"],
    }
    conditions_by_use |= {
        "crossed": ["ad", "cb"],
        "null first": [(None, "a")],
        "null last": [("a", None)],
        "none": [],
    }
    condition_rows = [
        (use, *pair)
        for use, conditions in conditions_by_use.items()
        for pair in conditions
    ]
    tables = {
        "governance_entity": make_records(
            "entity_id", *zip(conditions_by_use), kind="permissible_use"
        ),
        "dataset_link": make_records(
            "entity_id condition_type condition_value",
            *condition_rows,
            kind="permissible_use",
        ),
    }
    result = views.get_uses_with_digests(
        {name: table(spark, name, rows) for name, rows in tables.items()}
    )
    digests = pairs(result, "permissible_use_id", "conditions")
    assert digests["u"] == digests["reordered"] and digests["none"] is None
    assert len(set(map(str, digests.values()))) == len(conditions_by_use) - 1


def test_access_requests(run):
    assert_rows(
        run("access_requests")
        .filter("request_id IN ('r1', 'r4', 'r6', 'r9')")
        .drop("requested_on"),
        (
            "r1",
            "a",
            "A",
            "ann",
            "why",
            " APPROVED ",
            "approval",
            "why",
            "Owner",
            DAY + HOUR,
        ),
        ("r4", "a", "A", "ann", "why", "approved", None, None, None, None),
        ("r6", None, None, None, "why", "approved", None, None, None, None),
        ("r9", "a", "A", "ann", "why", "Pending", None, None, None, None),
    )


def test_access_request_turnaround(run):
    quarter = date(2024, 1, 1)
    assert_rows(
        run("access_request_turnaround"),
        ("ag", quarter, 6, 3, 4, 1, 1.5),
        (None, quarter, 2, 1, 2, 0, 1.0),
    )


def test_audit_access_approvals(run):
    authorities = ["Chair", "Owner"]
    assert_rows(
        run("audit_access_approvals"),
        ("r1", "a", "Owner", authorities, "authorized"),
        ("r2", "a", None, authorities, "wrong_authority"),
        ("r3", "a", "Owner", authorities, "contradicted"),
        ("r4", "a", None, authorities, "no_decision"),
        ("r5", "b", "Owner", [], "unrestricted"),
        ("r6", None, None, [], "no_dataset"),
    )


def test_inherit_security_markings(run):
    assert_rows(
        run("inherit_security_markings"),
        ("a", 1, 1, False, None),
        ("b", 3, 3, False, None),
        ("c", 0, 3, True, "b"),
        ("d", 0, 0, False, None),
    )


def test_trace_dataset_lineage(run):
    assert_rows(
        run("trace_dataset_lineage"),
        *[
            (1, "b", "downstream", *node_and_depth)
            for node_and_depth in [("c", 1), ("x", 2), ("d", 3)]
        ],
        *[
            (1, "b", "upstream", *node_and_depth)
            for node_and_depth in [("a", 1), ("c", 1)]
        ],
        (2, "b", "downstream", "c", 1),
        *[
            (request_id, "x", "upstream", *node_and_depth)
            for request_id in (3, 4)
            for node_and_depth in [("c", 1), ("b", 2)]
        ],
        (8, "x", "downstream", "d", 1),
    )


def test_row_violations(run):
    assert_rows(
        run("row_violations"),
        ("source_data", "4", "id_not_integer"),
        ("file_load_metadata", "1", "bad_status"),
        ("governance_entity", "low", "null_name"),
        ("governance_entity", "u3", "null_requires_approval"),
        ("dataset_link", "l7", "null_dataset_id"),
        ("access_audit", "r6", "null_actor"),
    )


def test_key_violations(run):
    assert_rows(
        run("key_violations"),
        ("governance_entity", "policy", "privacy", 2, "p1"),
        ("dataset_link", "policy", "a|p1", 2, "l1"),
    )


def test_orphan_references(run):
    assert_rows(
        run("orphan_references"),
        ("source_data", "2", "load_id", "3"),
        ("dataset", "b", "agency_id", "p1"),
        ("governance_entity", "u2", "parent_id", "ag"),
        ("dataset_link", "l4", "dataset_id", "gone"),
        ("access_audit", "r6", "dataset_id", "gone"),
        ("access_audit", "r4", "linked_id", "r1"),
        ("access_audit", "d2", "linked_id", "d1"),
        ("dataset_lineage", "e5", "downstream_dataset_id", "x"),
        ("dataset_lineage", "e6", "upstream_dataset_id", "x"),
    )


def test_key_audit_counts_and_lists_injected_violations(spark, data_dir):
    warehouse = Warehouse.scratch(spark, data_dir)
    audit = key_audit.audit_keys(warehouse)
    assert audit.count() == 23
    assert_rows(
        audit.filter("bad_rows > 0 OR rows_checked = 0"),
        ("dataset", "unique", "source_identifier", 4, 2, 1),
        ("dataset", "not_null", "source_identifier", 4, 1, 0),
        ("dataset", "not_null", "title", 4, 1, 0),
        ("distribution", "primary_key", "distribution_id", 3, 3, 1),
        ("distribution", "not_null", "created_at", 3, 1, 0),
        ("cases", "primary_key", "row_id", 3, 3, 1),
        ("defendants", "foreign_key", "row_id", 8, 2, 1),
        ("plaintiffs", "foreign_key", "row_id", 0, 0, 0),
    )
    violations = warehouse["key_offenders"]
    assert to_multiset(violations.drop("row")) == {
        tuple(row[:3]): row.bad_rows for row in audit.filter("bad_rows > 0").collect()
    }
    assert json.loads(violations.filter("table_name = 'defendants'").first().row) == {
        "row_id": 8
    }

    stored_cases = table(
        spark, "cases", make_records("row_id source_id", (7, 1), (9, 99))
    )
    warehouse.write(
        cases=Replace(stored_cases),
        defendants=Replace(stored_cases),
        plaintiffs=Replace(stored_cases),
    )
    fk_violations = key_audit.audit_keys(warehouse, stored_cases=True).filter(
        "rule = 'foreign_key' AND bad_rows > 0"
    )
    assert_rows(fk_violations, ("cases", "foreign_key", "source_id", 2, 1, 1))


def test_glossary_defines_seeds_and_preserves_existing_entries(spark, data_dir, run):
    published = run("publish_governance_glossary")
    assert_rows(
        published.filter("stored_id IS NOT NULL").select(
            "stored_id", "parent_name", "definition", "datasets"
        ),
        *[
            (stored_id, None, None, count)
            for stored_id, count in [("p1", 1), ("p2", 0), ("u2", 1), ("role", 0)]
        ],
        ("u1", "Privacy", None, 0),
        ("u3", "Privacy", None, 0),
        ("term", "data owner", None, 0),
    )
    seeds = published.filter("stored_id IS NULL").collect()
    assert (
        len(seeds)
        == len({seed.definition for seed in seeds if seed.definition})
        == 4 + 5 + 5
    )
    assert all(
        bool(seed.responsibilities) == (seed.kind == "governance_role")
        for seed in seeds
    )
    assert all(
        bool(seed.parent_name) == (seed.kind == "permissible_use") for seed in seeds
    )


def test_glossary_publish_is_idempotent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    warehouse = Warehouse.scratch(spark, data_dir)
    inserted = glossary.publish(warehouse, DAY)
    first_run = warehouse["glossary"]
    assert glossary.publish(warehouse, DAY).isEmpty() and to_multiset(
        warehouse["glossary"]
    ) == to_multiset(first_run)
    existing = first_run.join(
        inserted, first_run.entity_id == inserted.entity_id, "anti"
    ).withColumnRenamed("entity_id", "stored_id")
    assert_matches_reference_sql(existing, "stored_glossary_entries", data_dir)
