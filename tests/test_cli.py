"""The command-line entry point."""

from __future__ import annotations

from epistream.__main__ import main


def test_list_and_query(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "continent_weekly" in listed and "daily_report_job" in listed
    assert main(["query", "country_slug", sf0001, str(tmp_path / "out")]) == 0
    version = capsys.readouterr().out.strip()
    assert version.startswith(str(tmp_path / "out"))
    assert spark.read.parquet(version).count() > 0
