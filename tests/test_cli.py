from __future__ import annotations

from pathlib import Path

import pytest

from milepost import cli
from milepost.queries import all_queries
from milepost.streaming.intake import LatestReports
from tests.support import make_accident, make_message, write_datasets


@pytest.fixture
def run(workspace):
    workspace_args = ["--root", workspace.root, "--database", workspace.database]
    return lambda *args: cli.main([*args, *workspace_args])


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name in all_queries():
        assert f"\n{name}\n" in help_text and f"{name}`" in readme


@pytest.mark.parametrize(
    ("name", "rows"), [("dashboard_totals", 1), ("severity_cube", 8)]
)
def test_query_writes_result_table(run, workspace, tmp_path, name, rows):
    run("query", name, write_datasets(tmp_path, accidents=[make_accident("a")]))
    assert workspace.table(f"{name}_result").read().count() == rows


def test_stream_stops_after_processing_available_data(run, workspace, tmp_path):
    messages = [make_message(1, "a"), make_message(2, "a", severity=4)]
    run(
        "stream",
        "latest_reports",
        write_datasets(tmp_path / "feed", accident_feed=messages),
    )
    assert LatestReports(workspace).result().select("id", "severity").collect() == [
        ("a", 4)
    ]
