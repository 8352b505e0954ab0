"""Tests for the CLI and the documentation of its jobs."""

from pathlib import Path

from riskframe.catalogue import JOBS
from riskframe.cli import build_parser, main
from riskframe.sources.store import Store


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = build_parser().format_help()

    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_job_prints_and_saves_result(spark, tiny, tmp_path, capsys):
    assert main(["target_distribution", tiny, "--save", str(tmp_path)]) == 0

    assert "share_pct" in capsys.readouterr().out
    assert Store(spark, tmp_path).load("target_distribution").count() == 2
