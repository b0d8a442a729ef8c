"""End-to-end tests for the CLI commands, starting from an empty warehouse."""

import json

import pytest

from docketlake.cli import main
from docketlake.registry import QUERIES
from tests.support import to_multiset, make_court_csv


@pytest.fixture
def run(capsys):
    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_list_shows_every_query_with_description(run):
    descriptions = dict(line.split(":", 1) for line in run("list").splitlines())
    assert descriptions.keys() == QUERIES.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_court_commands(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    (tmp_path / "types.csv").write_text("header\n1,Loan,D,,,,\n")
    for name in ("export 1.csv", "export 2.csv"):
        (tmp_path / name).write_text(
            make_court_csv({"id": "7", "case_type": "Loan", "dob": "1990-1-2"})
        )
    input_args = [tmp_path, "--pattern", "export*.csv"]

    assert "|2|export1.csv|true|" in run("inspect", warehouse, *input_args)
    assert "|TotalSourceRows|2|" in run(
        "load", warehouse, *input_args, "--sheet", "types.csv"
    )
    assert "|skipped|2|" in run("resume", warehouse, *input_args)
    assert "export" not in run("status", warehouse, "--only", "failed")
    assert "|rows|final_cases|1|NULL|pass|" in run("verify", warehouse)
    run("process", warehouse, "--loads", 2)
    assert "|same|1|" in run("reconcile-cases", warehouse)
    assert "|cases|foreign_key|source_id|1|0|0|" in run(
        "audit-keys", warehouse, "--stored-cases"
    )
    run("compact", warehouse, "source_data")
    statement = "SELECT c.load_id, safe_to_date(dob, 'YYYY-MM-DD') FROM cases c JOIN vw_drop_extras USING (source_id)"
    assert "|2|1990-01-02|" in run("sql", warehouse, statement)
    run("query", "category_share", warehouse, "--output", tmp_path / "shares")
    assert to_multiset(spark.read.parquet(str(tmp_path / "shares"))) == {
        ("DEBT", 1, 100.0, 1): 1
    }


@pytest.mark.parametrize(
    "arguments",
    [["status"], ["compact", "cases"], ["load", "/no/such/inbox"], ["trace", "a"]],
)
def test_invalid_path_or_name_exits_with_error(run, tmp_path, arguments):
    with pytest.raises(SystemExit, match="error: "):
        run(arguments[0], tmp_path, *arguments[1:])


def test_governance_commands(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    submission_path = tmp_path / "submitted.json"
    submission = {
        "submission_id": 1,
        "submitted_at": "2024-01-01T00:00:00",
        "source_identifier": "s",
        "title": "t",
    }
    submission_path.write_text(
        json.dumps(
            submission | {"agency": {"name": "a"}, "markings": [{"name": "Public"}]}
        )
    )

    assert "|security_marking|Public|" in run("seed", warehouse)
    assert "|governance_role|5|" in run("publish-glossary", warehouse)
    assert "|dataset_security_marking|0|1|0|1|" in run(
        "submit", warehouse, submission_path, "--format", "json"
    )
    assert "|a|1|1|1|0|0|" in run("query", "governance_gaps_by_agency", warehouse)
    delete_output = run(
        "delete", warehouse, "governance_entity", "name IN ('a', 'Public')"
    )
    assert "|dataset_link|1|" in delete_output and "|dataset.agency|1|" in delete_output
