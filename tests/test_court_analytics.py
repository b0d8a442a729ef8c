"""Tests for repeat-filer detection and party identity resolution. All names and addresses are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from math import comb

from pyspark.sql.functions import count_distinct, lit

from docketlake.operators.frames import constant_table
from docketlake.plans.court import analytics, identities, queries
from tests.support import to_multiset


def test_serial_evictions_match_brute_force_reference(spark):
    rng = random.Random(6)
    filing_dates = {
        row_id: date(2020, 1, 1) + timedelta(rng.randrange(25)) for row_id in range(40)
    }
    sides = [
        {
            n: rng.sample("ABCDEFGHIJKLMNOP", rng.choice([0, 1, 1, 2, 9]))
            for n in filing_dates
        }
        for _ in range(2)
    ]
    dates_by_pair = defaultdict(list)
    for row_id, day in filing_dates.items():
        for pair in product(sides[0][row_id], sides[1][row_id]):
            dates_by_pair[pair].append(day)
    expected = Counter(
        (
            *pair,
            len(dates),
            min(dates),
            max(dates),
            min((b - a).days for a, b in pairwise(sorted(dates))),
        )
        for pair, dates in dates_by_pair.items()
        if len(dates) > 1
    )

    versions = [
        (row_id, "EVICTION", day + timedelta(offset))
        for row_id, day in filing_dates.items()
        for offset in (0, 3)
    ]
    ignored_rows = [
        (None, "EVICTION", date(2020, 1, 1)),
        (0, "DEBT", date(2001, 1, 1)),
        (1, "EVICTION", None),
    ]
    cases = constant_table(
        spark, versions + ignored_rows, "row_id bigint, category string, file_date date"
    )
    plaintiffs, defendants = (
        constant_table(
            spark,
            [
                (row_id, *name_variant)
                for row_id, names in side.items()
                for name in names
                for name_variant in [(name, " "), ("x", name.lower()), ("", None)]
            ],
            "row_id bigint, name string, org_name string",
        )
        for side in sides
    )
    assert (
        to_multiset(analytics.find_serial_evictions(cases, plaintiffs, defendants))
        == expected
    )


def make_firm(name, address=None, zip_code=None):
    return None, name, address, zip_code


def make_person(name, address=None, zip_code=None):
    return name, None, address, zip_code


OFFICE = ("1 Quay Street", "11111")
HOME = ("2 Elm Road", "22222")
IDENTITIES = [
    [
        make_firm("Vexel Café Funding LLC", *OFFICE),
        make_firm("Vexel Café Funding LLC", *OFFICE),
        make_firm(" VEXEL  CAFE FUNDING, L.L.C.", "NA", ""),
        make_firm("The Vexel Cafe Funding Co., Inc.", "9 Far Way", "99999"),
        make_firm("Vexel Cafe Fundng Inc", "1 Quay St.", "11111-0001"),
        make_firm("Vexle Cafe Funding", *OFFICE),
        make_firm("Vexel Cafe Funding LC", *OFFICE),
        make_person("Vexel Cafe Funding"),
    ],
    [make_firm("Vexal Cafe Funding LLC", "5 Other Lane", "55555")],
    [make_firm("Quay Fund II LP", *OFFICE)],
    [make_firm("Quay Fund III LP", *OFFICE)],
    [make_firm("Orn & Sons", *OFFICE), make_firm("Orn and Sons Ltd")],
    [
        make_person("Tessick, Mario", *HOME),
        make_person("MARIO TESSICK", "2 Elm Rd"),
        make_person("Tesick, Mario", *HOME),
        make_person("Tessick, Mario", "8 Ash Lane", "22222"),
    ],
    [make_person("Tessick, Maria", *HOME), make_person("Tessick, Maria")],
    [make_person("Tessick, Mario", "7 Oak Drive", "77777")],
    [make_person("Odra, Lum", "3 Fir Way", "33333")],
    [make_person("Odra, Lum", "4 Yew Way", "44444")],
    [make_person("Odra, Lum")],
    [make_person("z" * 30_000, *HOME), make_person("Z" * 30_000, *HOME)],
    [make_person("???", *HOME)],
    [
        make_firm("Jon Brell LLC", "1 Ash Way", "10001"),
        make_firm("Jon Brell, L.L.C.", "2 Ash Way", "10002"),
    ],
    [make_person("Brell, Jon", "1 Ash Way", "10001")],
    [make_person("Brell, Jon", "2 Ash Way", "10002")],
    [make_person("Brell, Jon", "3 Ash Way", "10003")],
    [make_person("Millner, John", *HOME)],
    [make_person("Millner, Joan", *HOME)],
    [
        make_person("Carl Webner Jr", *HOME),
        make_person("Webner, Carl, Jr.", *HOME),
        make_person("Weebner Jr., Carl", *HOME),
    ],
    [make_person("Carl Webner Sr", *HOME)],
    [
        make_firm("Haven Bank, N.A.", *OFFICE),
        make_person("Haven Bank", *OFFICE),
        make_person("HAVEN BANK N.A.", *HOME),
    ],
    [make_person("Li Na", *HOME)],
    [make_person("Li Na", *OFFICE)],
    [
        make_firm("Quay " * 62 + "Holdings", *OFFICE),
        make_firm("Quay " * 62 + "Holdinks", *OFFICE),
    ],
    [make_firm("ABC", *OFFICE)],
    [make_firm("ABD", *OFFICE)],
]


def test_resolved_identities_match_expected_groups(spark):
    named = [
        (group_id, *party)
        for group_id, group in enumerate(IDENTITIES)
        for party in group
    ]
    unnamed = [(99, *make_person(name, *HOME)) for name in (None, "NA", " ")]
    schema = "row_id bigint, name string, org_name string, address string, zip string"
    parties = constant_table(spark, named + unnamed, schema)
    address_ln1_parties = parties.withColumnRenamed(
        "address", "address_ln1"
    ).withColumn("address", lit("NA"))
    sides = {
        "plaintiff": parties.withColumn("address_ln1", lit("")),
        "defendant": address_ln1_parties,
    }
    resolved = identities.resolve_identities(sides).collect()

    groups = defaultdict(list)
    for row in resolved:
        groups[row.identity_id].append(row.row_id)
    pair_counts = Counter(
        a == b for members in groups.values() for a, b in combinations(members, 2)
    )
    true_pairs = sum(comb(2 * len(group), 2) for group in IDENTITIES)
    precision = pair_counts[True] / pair_counts.total()
    recall = pair_counts[True] / true_pairs
    assert (precision, recall) == (1, 1), [
        members for members in groups.values() if len(set(members)) > 1
    ]
    assert sorted(groups.values()) == [
        [group_id] * 2 * len(group) for group_id, group in enumerate(IDENTITIES)
    ]
    attributes = {
        row.row_id: (row.identity_name, row.identity_kind, row.mentions)
        for row in resolved
    }
    assert (attributes[0], attributes[5]) == (
        ("VEXEL CAFÉ FUNDING LLC", "firm", 16),
        ("TESSICK, MARIO", "person", 8),
    )


def test_sample_data_identities_are_consistent_with_addresses(spark, data_root):
    resolved = queries.resolve_party_identities(
        spark, str(data_root / "sf0.01")
    ).dropna(subset=["address", "zip5"])
    address_count, name_address_count, identity_count, identity_address_count = (
        resolved.agg(
            count_distinct("address", "zip5"),
            count_distinct("party_name", "address", "zip5"),
            count_distinct("identity_id"),
            count_distinct("identity_id", "address", "zip5"),
        ).first()
    )
    assert identity_address_count - address_count <= 0.05 * (
        name_address_count - address_count
    )
    assert identity_count >= 0.99 * identity_address_count
