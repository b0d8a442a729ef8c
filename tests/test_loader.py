"""Test court file ingestion tracked by the load ledger. The malformed files are synthetic test data."""

from datetime import datetime

import pytest

from docketlake.plans.court import ledger, lookup
from docketlake.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_court_csv,
    pairs,
    table,
    values,
    write_tables,
)

NOW = datetime(2024, 3, 10, 2, 30)
SHEET_HEADER = "case_count,case_type,subtype,notes,,,\r\n"


def name(label):
    return f"Court Data_{label}.csv"


def make_debt_record(case_id):
    return {
        "id": str(case_id),
        "case_type": "Loan",
        "defendant": '[{"Name":"a"},{"Name":"b"}]',
    }


@pytest.fixture
def inbox(tmp_path):
    files = {
        "case_types.csv": f"{SHEET_HEADER}1,Loan,D,,,,\r\n",
        name("done"): make_court_csv(make_debt_record(10), make_debt_record(11)),
        name("emptied"): "",
        name("stopped"): make_court_csv(make_debt_record(20)),
        name("spoiled"): make_court_csv(make_debt_record(30)) + "cut,off",
        name("New"): make_court_csv(make_debt_record(40), make_debt_record(40)),
        name("bad"): make_court_csv(make_debt_record(50)) + "\r\n",
    }
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for file_name, content in files.items():
        (inbox_dir / file_name).write_bytes(content.encode())
    return inbox_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    statuses = {
        "done": "completed",
        "emptied": "completed",
        "stopped": "started",
        "spoiled": None,
        "lost": "failed",
    }
    loads = [
        {
            "load_id": load_id,
            "file_name": name(label),
            "load_status": status,
            "rows_loaded": 1,
            "error_message": "old",
        }
        for load_id, (label, status) in enumerate(statuses.items(), 1)
    ]
    source_rows = [
        {"source_id": 70 + n, "load_id": load_id, **make_debt_record(n)}
        for n, load_id in enumerate([1, 2, 3, 4, None], 1)
    ]
    base_dir = write_tables(
        tmp_path / "base",
        file_load_metadata=loads,
        source_data=source_rows,
        case_types=[{"case_type": "Old", "subtype": "E"}],
    )
    return lambda: Warehouse(spark, tmp_path / "warehouse", base_dir)


def test_parse_sheet_skips_headers_and_normalizes_values(spark):
    content = (
        f'anything\r\n1,a ,D,"x,\r\ny",,,NA\r\n{SHEET_HEADER}{SHEET_HEADER}NA,,,,,,z\r'
    )
    sheet = lookup.parse_sheet(table(spark, "intake_files", [{"content": content}]))
    assert sheet.problems == []
    assert set(to_multiset(sheet.rows)) == {
        (1, "a ", "D", "x,\ny", "", "", None),
        (None, "", "", "", "", "", "z"),
    }


@pytest.mark.parametrize(
    ("lines", "problem"),
    [
        ("1,a,D,,,", "seven fields"),
        ('1,a,D,,,,"open', "seven fields"),
        (",a,D,,,,", "not an integer"),
        ("2147483648,a,D,,,,", "not an integer"),
        ("1,NA,D,,,,", "is null"),
        ("1,a,D,,,,\n2,a,D,,,,", "repeat"),
        (None, "missing"),
    ],
)
def test_invalid_sheet_leaves_lookup_table_unchanged(warehouse, inbox, lines, problem):
    if lines:
        (inbox / "new.csv").write_text(SHEET_HEADER + lines)
    assert problem in lookup.reload_lookup(warehouse(), inbox, NOW, "new.csv")[0]
    assert values(warehouse()["case_types"], "case_type") == ["Old"]
