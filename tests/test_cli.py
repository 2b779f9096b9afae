"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import os

from faremill.__main__ import main
from faremill.sources.storage import read_clean_table, read_mart_csv
from faremill.sources.tables import table_path


def test_cli_jobs(spark, tiny_dir, tmp_path, capsys):
    raw, zones = table_path(tiny_dir, "trip_records"), table_path(tiny_dir, "taxi_zones")
    clean, marts, board = (str(tmp_path / n) for n in ("clean", "marts", "dashboard"))
    assert main(["clean", "--raw", raw, "--out", clean]) == 0
    rows = read_clean_table(spark, clean).count()
    assert f"clean rows: {rows} of" in capsys.readouterr().out
    assert main(["redeliver", "--raw", table_path(tiny_dir, "trip_redeliveries"), "--clean", clean]) == 0
    assert "replaced pickup dates: 2025-01-07, 2025-01-15, 2025-01-23" in capsys.readouterr().out
    assert main(["marts", "--clean", clean, "--zones", zones, "--out", marts]) == 0
    assert read_mart_csv(spark, "rate", marts).count() > 0
    assert main(["dashboard", "--marts", marts, "--out", board]) == 0
    assert os.path.exists(board)
    assert main(["refresh", "--raw", raw, "--zones", zones, "--out", str(tmp_path / "run")]) == 0
    assert "clean_rows:" in capsys.readouterr().out
