"""Test the command-line interface."""

import json

import pytest

from tidemark import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)


def test_run_writes_job_output(spark, billing_dir, tmp_path):
    output_path = str(tmp_path / "bounds")
    assert cli.main(["run", "offset_bounds", billing_dir, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 1


def test_sync_reports_rows_added_or_error(sample_path, tmp_path, capsys):
    config_path = tmp_path / "tables.json"

    def run_sync(offset_column):
        table_config = {"name": "t", "path": sample_path, "offsetColumn": offset_column}
        config_path.write_text(json.dumps([table_config]))
        exit_code = cli.main(["sync", str(config_path), str(tmp_path / "copies")])
        return exit_code, "".join(capsys.readouterr())

    assert run_sync("day") == (0, "t: 6 rows added, 6 in all\n")
    assert run_sync("day") == (0, "t: 0 rows added, 6 in all\n")
    exit_code, message = run_sync("label")
    assert exit_code == 1 and "not string" in message


def test_status_shows_committed_offset_and_pending_rows(sample_path, tmp_path, capsys):
    config_path = tmp_path / "tables.json"

    def run_command(command, **options):
        table_config = {
            "name": "t",
            "path": sample_path,
            "offsetColumn": "id",
            **options,
        }
        config_path.write_text(json.dumps([table_config]))
        assert cli.main([command, str(config_path), str(tmp_path / "copies")]) == 0
        return capsys.readouterr().out

    assert run_command("status") == "t: committed nothing, newest 8, 8 rows pending\n"
    assert not (tmp_path / "copies").exists()
    run_command("sync", where="id <= 5")
    assert run_command("status") == "t: committed 5, newest 8, 3 rows pending\n"
    assert (
        run_command("status", where="id > 8")
        == "t: committed 5, newest none, 0 rows pending\n"
    )
