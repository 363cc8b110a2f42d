"""The command-line runner lists the named analyses and rejects unknown ones."""

import pytest

from geoposts.__main__ import analyses, main


def test_lists_analyses(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "tag_stats_by_uses" in names and "owner_report" in names
    assert "posts" not in names and sorted(names) == sorted(analyses())


def test_rejects_unknown_analysis():
    with pytest.raises(SystemExit):
        main(["no_such_analysis", "/nowhere", "/nowhere/out"])
