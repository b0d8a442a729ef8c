"""Seed data for every governance warehouse: baseline roles, policies, markings and permissible uses."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, lower

from docketlake.operators.frames import constant_table, materialize, union_all
from docketlake.operators.merge import exclude_existing_keys
from docketlake.plans.governance.defaults import RunDefaults
from docketlake.plans.governance.model import ENTITY, get_entities, filter_by_kind
from docketlake.sources.warehouse import Append, Warehouse

SEED_KINDS = ("governance_role", "policy", "security_marking", "permissible_use")

# Name, authority level and responsibilities.
ROLES = [
    (
        "Data Owner",
        "executive",
        "Decides on access requests, names stewards and accepts the risk that remains.",
    ),
    (
        "Data Steward",
        "manager",
        "Describes datasets, follows up on failed checks and answers users' questions.",
    ),
    (
        "Privacy Officer",
        "executive",
        "Reviews uses of personal data, signs off anonymization and reports breaches.",
    ),
    (
        "Security Officer",
        "executive",
        "Assigns markings, reviews who read sensitive tables and tracks open findings.",
    ),
    (
        "Data Governance Council Chair",
        "executive",
        "Sets the council's agenda, settles disputes and records rulings.",
    ),
]

# Name, policy type, legal authority and effective date. All are reviewed yearly.
POLICIES = [
    ("Privacy Act of 1974", "privacy", "5 U.S.C. § 552a", date(1974, 9, 27)),
    ("CIPSEA Confidentiality", "privacy", "44 U.S.C. § 3501", date(2002, 12, 17)),
    (
        "OMB M-19-23 FDS Strategy",
        "governance",
        "OMB Memorandum M-19-23",
        date(2019, 6, 4),
    ),
    ("FedRAMP High Baseline", "cybersecurity", "FedRAMP", date(2017, 6, 1)),
    (
        "Records Retention Schedule",
        "retention",
        "Agency Records Schedule",
        date(2021, 1, 1),
    ),
]
REVIEW_CYCLE_DAYS = 365

# Name and classification level.
MARKINGS = [
    ("Public", "low"),
    ("Controlled Unclassified Information", "moderate"),
    ("High-Value Asset", "high"),
]

# Policy, use case, whether approval is required, and the approving role.
PERMISSIBLE_USES = [
    ("Privacy Act of 1974", "Program service delivery", True, "Data Owner"),
    (
        "Privacy Act of 1974",
        "Statistical analysis with de-identification",
        True,
        "Privacy Officer",
    ),
    (
        "CIPSEA Confidentiality",
        "Statistical release",
        True,
        "Data Governance Council Chair",
    ),
    ("OMB M-19-23 FDS Strategy", "Data inventory publication", False, "Data Steward"),
    ("FedRAMP High Baseline", "Operational monitoring", False, "Security Officer"),
]

DESCRIPTIONS = {
    "Data Owner": "Answers for a program's data and approves how it is used.",
    "Data Steward": "Keeps a dataset's quality and metadata in order from day to day.",
    "Privacy Officer": "Assesses what collections mean for privacy and handles breaches.",
    "Security Officer": "Authorizes systems and confirms security markings.",
    "Data Governance Council Chair": "Leads the council that settles policy across programs.",
    "Privacy Act of 1974": "Limits what an agency may keep about a person, and to whom it may pass that on.",
    "CIPSEA Confidentiality": "Keeps what was given for statistics from being used for anything else.",
    "OMB M-19-23 FDS Strategy": "Asks agencies to know their data, govern it and use it as evidence.",
    "FedRAMP High Baseline": "Sets the controls for cloud systems whose failure would do severe harm.",
    "Records Retention Schedule": "Says how long each kind of record is kept and what happens to it then.",
    "Public": "May be released to anyone.",
    "Controlled Unclassified Information": "May be shared only under the controls that apply to it.",
    "High-Value Asset": "Needs the strongest protection that the agency has.",
    "Program service delivery": "Staff use a person's records to provide what that person applied for.",
    "Statistical analysis with de-identification": "Analysts study records from which nobody can be recognized.",
    "Statistical release": "Totals are published once it is sure that they give no respondent away.",
    "Data inventory publication": "Descriptions of datasets, not their contents, appear in the public inventory.",
    "Operational monitoring": "Operators read logs and metrics to keep systems safe and running.",
}


def _with_description(seeds: DataFrame) -> DataFrame:
    descriptions = create_map(
        *[lit(text) for entry in DESCRIPTIONS.items() for text in entry]
    )
    return seeds.withColumn("description", descriptions[col("name")])


def insert_missing_seeds(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Insert and return the missing seed rows, matching names case-insensitively. Existing rows are never updated."""
    spark = warehouse.spark
    existing = warehouse[ENTITY]
    defaults = RunDefaults(now, warehouse.version)
    policies = constant_table(
        spark,
        POLICIES,
        "name string, policy_type string, authority string, effective_date date",
    )
    seeds_by_kind = {
        "governance_role": constant_table(
            spark, ROLES, "name string, authority_level string, responsibilities string"
        ),
        "policy": policies.withColumn("review_cycle_days", lit(REVIEW_CYCLE_DAYS)),
        "security_marking": constant_table(
            spark, MARKINGS, "name string, classification_level string"
        ),
    }
    incoming = union_all(
        defaults.fill(_with_description(df), ENTITY, kind, ["name"])
        for kind, df in seeds_by_kind.items()
    )
    new_entities = exclude_existing_keys(incoming, existing, ["kind", lower("name")])

    parent_policies = filter_by_kind(
        union_all([existing, new_entities]), "policy"
    ).selectExpr("name AS policy", "entity_id AS parent_id")
    uses_schema = "policy string, name string, requires_approval boolean, approval_authority string"
    uses = (
        constant_table(spark, PERMISSIBLE_USES, uses_schema)
        .join(parent_policies, "policy")
        .drop("policy")
    )
    incoming = defaults.fill(
        _with_description(uses), ENTITY, "permissible_use", ["parent_id", "name"]
    )
    new_uses = exclude_existing_keys(
        incoming,
        get_entities(warehouse, "permissible_use"),
        ["parent_id", lower("name")],
    )

    inserts = materialize(union_all([new_entities, new_uses]))
    warehouse.write(governance_entity=Append(inserts))
    return inserts
