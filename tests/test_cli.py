"""The command line runs the scheduled jobs end to end on the smallest tables."""

import json
import os

from learnmart import cli


def test_cli_jobs(spark, data_root, tmp_path, capsys):
    tables = os.path.join(data_root, "sf0.001")
    wh = str(tmp_path / "wh")
    cli.main(["rebuild-performance-mart", "--tables", tables, "--warehouse", wh])
    rebuilt = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    cli.main(["refresh-performance-mart", "--tables", tables, "--warehouse", wh])
    refreshed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert rebuilt > 0 and refreshed == rebuilt
    args = ["nightly-student-mart", "--tables", tables, "--warehouse", wh, "--run-ts", "2026-06-15T02:00:00"]
    cli.main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    cli.main(args)
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == second and first["rows"] == first["upserted"]


def test_cli_query(spark, data_root, capsys):
    cli.main(["query", "row_count", "--tables", os.path.join(data_root, "sf0.001")])
    assert "| n" in capsys.readouterr().out.replace("|n", "| n")
