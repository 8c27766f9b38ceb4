import pyarrow.parquet as pq
import pytest

from pacehouse import cli
from pacehouse.jobs import JOBS
from tests.support import parse_utc, to_json_line, to_parquet_bytes, record, state


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    (tmp_path / "source").mkdir()

    def run_cli(*args) -> str:
        cli.main(
            [
                *map(str, args),
                "--source",
                str(tmp_path / "source"),
                "--warehouse",
                str(tmp_path / "house"),
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_rejects_unknown_job(command):
    with pytest.raises(SystemExit):
        command("run", "no_such_job")


def test_end_to_end_from_account_import_to_mart_query(command, tmp_path):
    account_dir = tmp_path / "accounts" / "7"
    account_dir.mkdir(parents=True)
    (account_dir / "state.json").write_text(state(7, "2024-01-02")["document"])
    (account_dir / "old.parquet").write_bytes(
        to_parquet_bytes(
            id=[1.0], distance=[1000], start_datetime=[parse_utc("2024-01-01")]
        )
    )
    # The last line is intentionally malformed.
    lines = [
        to_json_line(record(1, "2024-01-01")),
        to_json_line(record(2, "2024-01-20")),
        "{",
    ]
    (account_dir / "records.jsonl").write_text("\n".join(lines))

    command("adopt", account_dir.parent)
    command("adopt", account_dir.parent)
    assert "Monthly" in command("run", "elt_end_to_end")
    totals_sql = """SELECT total_distance_km AS km, (SELECT count(*) FROM raw_activities) AS records,
                       (SELECT max(athlete_id) FROM unadopted_lines) AS athlete_with_bad_line
                FROM summary_mart WHERE granularity = 'Monthly'"""
    command("sql", totals_sql, "--output", tmp_path / "totals")
    assert pq.read_table(tmp_path / "totals").to_pylist() == [
        {"km": 6.0, "records": 2, "athlete_with_bad_line": 7}
    ]
    assert "unadopted_lines/00000001" in command("superseded")

    command("compact", "activities", "staged_activities", "raw_activities")
    assert "/activities/00000002.append" in command("superseded")
    command("run", "elt_end_to_end")
    command("sql", totals_sql, "--output", tmp_path / "again")
    assert pq.read_table(tmp_path / "again") == pq.read_table(tmp_path / "totals")
