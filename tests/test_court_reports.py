"""Tests for the court reports, using a small synthetic dataset and hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from docketlake.registry import QUERIES
from tests.support import assert_rows, make_records, write_all_tables

RECENT = datetime(2023, 7, 1)
OLD = datetime(2023, 6, 30, 23, 59, 59)
ELM, CITY = "Elm County Court", "CITY COUNTY"


def make_party(name=None, zip_code=None, firm=None):
    return {"Name": name, "Zip Code": zip_code, "Business or Organization Name": firm}


ANN = make_party("Ann", "11111-2222")
BOB = make_party("Bob", "11111")
CY = make_party("Cy", "1111")
BANK = json.dumps(make_party("x", firm=" quay  bank"))
SOURCE = make_records(
    "source_id load_id id case_type court filing_date status updated_at court_system defendant plaintiff",
    (
        1,
        1,
        "1",
        "Loan",
        ELM,
        "2020-03-31",
        "Open",
        "2021",
        None,
        json.dumps([ANN, BOB]),
        BANK,
    ),
    (2, 1, "1", "Loan", ELM, "2020-03-31", "Closed", "NA", None, json.dumps(ANN), BANK),
    (
        3,
        1,
        "2",
        "Loan",
        ELM,
        "2021-03-01",
        "",
        None,
        None,
        "[]",
        json.dumps(make_party("Abe")),
    ),
    (4, 1, "3", "Dual", CITY, "1900-01-01", None, "", None, json.dumps(CY), "NA"),
    (5, 2, "4", "Loan", None, "2021-02-30", None, None, None, '{"Name":', "7"),
    (6, 3, "1", "Loan", ELM, "2020-03-31", "Open", "2021", None, None, None),
    (7, 4, None, "Loan", ELM, "2022-01-01", None, None, None, json.dumps(BOB), ""),
    (8, 1, "5", " loan", None, None, None, None, "Traffic", None, None),
    (9, 99, "x", " loan", None, None, None, None, "civil", None, None),
    (10, None, "y", "Lien", None, None, None, None, None, None, None),
    (11, 1, "6", "NA", None, None, None, None, None, json.dumps(BOB), None),
    (12, 4, "7", "Loan", None, None, None, None, None, None, None),
    (13, 1, "8", "NA", None, None, "Open", None, None, None, None),
    (14, 4, "8", "Loan", None, None, "Open", None, None, None, None),
)
LEDGER = make_records(
    "load_id file_name load_status rows_loaded load_started_at",
    (1, "a", "completed", 7, RECENT),
    (2, "b", "completed", None, OLD),
    (3, "c", "completed", 2, OLD),
    (4, "d", None, 3, RECENT),
    (5, "e", "failed", 0, RECENT),
    (6, "f", "completed", 0, None),
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    lookup_csv = "header\n1,Loan,D,,,,\n1,Dual,E,,,,\n1,Lien,PD,,,,\n"
    data_dir = write_all_tables(
        tmp_path_factory.mktemp("court"),
        source_data=SOURCE,
        file_load_metadata=LEDGER,
        case_types=make_records(
            "case_type subtype",
            ("Loan", "D"),
            ("Dual", "D"),
            ("Dual", "E"),
            ("LOAN", "X"),
        ),
        intake_files=[{"file_name": "case_types.csv", "content": lookup_csv}],
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_reconcile_loads(run):
    assert_rows(
        run("reconcile_loads"),
        (1, "completed", 7, 7, "ok"),
        (2, "completed", None, 1, "mismatch"),
        (3, "completed", 2, 1, "mismatch"),
        (4, None, 3, 3, "partial"),
        (5, "failed", 0, 0, "not_loaded"),
        (6, "completed", 0, 0, "ok"),
        (99, None, None, 1, "untracked"),
        (None, None, None, 1, "untracked"),
    )


def test_load_yield(run):
    newest_first = [
        ("f", 1, None, 0),
        ("a", 2, RECENT, 7),
        ("c", 3, OLD, 2),
        ("b", 4, OLD, None),
    ]
    assert_rows(run("load_yield"), *[(*load, 9) for load in newest_first])


def test_check_party_json(run):
    assert_rows(
        run("check_party_json").filter("load_id IS NULL OR load_id <= 2"),
        (1, "defendant", "array", 1, 2),
        (1, "defendant", "object", 3, 3),
        (1, "defendant", "empty_array", 1, 0),
        (1, "defendant", "missing", 2, 0),
        (1, "plaintiff", "object", 3, 3),
        (1, "plaintiff", "missing", 4, 0),
        (2, "defendant", "invalid", 1, 0),
        (2, "plaintiff", "scalar", 1, 1),
        (None, "defendant", "missing", 1, 0),
        (None, "plaintiff", "missing", 1, 0),
    )


def test_pending_loads(run):
    assert_rows(
        run("pending_loads"), (2, "b", 1, False), (3, "c", 1, True), (6, "f", 0, True)
    )


def test_county_cases(run):
    assert_rows(
        run("county_cases").select("row_id", "case_status"),
        (1, "Open"),
        (1, "Closed"),
        (2, ""),
        (None, None),
    )


def test_cases_with_defendants(run):
    assert_rows(
        run("cases_with_defendants").select("row_id", "defendant_name"),
        *[(1, "Ann"), (1, "Ann"), (1, "Bob"), (3, "Cy"), (3, "Cy")] * 2,
        *[(row_id, None) for row_id in (2, 4, 7, 8, None)],
    )


def test_filing_date_range(run):
    assert_rows(run("filing_date_range"), (date(1900, 1, 1), date(2022, 1, 1), 9))


def test_monthly_filings_by_court(run):
    assert_rows(
        run("monthly_filings_by_court"),
        (ELM, "DEBT", date(2020, 3, 1), 1, 0),
        (ELM, "DEBT", date(2021, 3, 1), 1, 1),
        (CITY, "DEBT", date(1900, 1, 1), 1, 0),
        (CITY, "EVICTION", date(1900, 1, 1), 1, 0),
    )


def test_top_plaintiffs_by_court(run):
    assert_rows(
        run("top_plaintiffs_by_court"),
        (ELM, "DEBT", 1, "ABE", 1, 0.5),
        (ELM, "DEBT", 2, "QUAY BANK", 1, 0.5),
    )


def test_cases_by_defendant_zip(run):
    assert_rows(run("cases_by_defendant_zip"), ("11111", 1, 1, 0), (None, 1, 1, 1))


def test_latest_case_versions(run):
    assert_rows(
        run("latest_case_versions").filter("row_id IS NULL OR row_id <= 3"),
        (1, None, ELM, "Open", "2021", 2, 2, ["DEBT"]),
        (2, None, ELM, "", None, 1, 1, ["DEBT"]),
        (3, None, CITY, None, None, 2, 0, ["DEBT", "EVICTION"]),
    )


def test_unmapped_case_types(run):
    assert_rows(
        run("unmapped_case_types"), (" loan", 2, 1, "LOAN"), ("Lien", 1, 0, None)
    )


def test_lookup_change_impact(run):
    category_changes = [
        ("Dual", "DEBT+EVICTION", "EVICTION", 1),
        ("Lien", "NONE", "POSSIBLE DEBT", 1),
    ]
    assert_rows(run("lookup_change_impact"), *category_changes)


def test_reconcile_case_tables(run):
    assert_rows(
        run("reconcile_case_tables"),
        (1, "same", 2, ["case_status", "update_date"], 3, 2, 3, 2),
        (2, "same", 1, [], 0, 1, 0, 1),
        (3, "same", 2, ["category"], 1, 0, 2, 0),
        (4, "same", 1, [], 0, 1, 0, 1),
        (6, "only_old", 0, None, 1, 0, 0, 0),
        (7, "only_final", 1, None, 0, 0, 0, 0),
        (8, "differs", 1, ["case_type", "category"], 0, 0, 0, 0),
    )
