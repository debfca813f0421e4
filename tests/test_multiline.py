"""Tests for reading CSV records with quoted newlines. Inputs are synthetic, and some are intentionally malformed."""

import pytest

from routegraph.core import ordering
from routegraph.errors import DataQualityError
from routegraph.schemas import EXPORT_SCHEMAS
from routegraph.sources.csv_lines import read_export_lines, read_multiline
from tests.support.tables import assert_rows


def test_sorts_only_boundary_lines_of_multiline_records(spark, tmp_path, monkeypatch):
    original_place = ordering._place
    sorted_counts = []
    monkeypatch.setattr(
        ordering,
        "_place",
        lambda df: sorted_counts.append(df.count()) or original_place(df),
    )
    multiline = ['1,"a\n\n""b""\nc","d\r\ne"', '2,"\n"']
    single_line = [f'{i},"x,y"' for i in range(100)]
    for name in ("one.csv", "other.csv"):
        (tmp_path / name).write_bytes("\r\n".join(multiline + single_line).encode())
    lines = read_multiline(spark, str(tmp_path)).select("line_id", "line_text")
    assert_rows(
        lines, [(1, multiline[0]), (6, multiline[1]), *enumerate(single_line, 8)] * 2
    )
    assert sorted_counts == [8]


def test_quotes_are_not_matched_across_files(spark, tmp_path):
    for name in ("one.csv", "other.csv"):
        (tmp_path / name).write_text('1,"a\n2,b\n')
    with pytest.raises(DataQualityError, match="never closed"):
        read_multiline(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_table_filter_is_pushed_down_to_export_scan(spark, tmp_path, capsys, multiline):
    for table in EXPORT_SCHEMAS:
        (tmp_path / table).mkdir()
        (tmp_path / table / "part.csv").write_text(
            "" if table == "operates" else f'id,text\n1,\n1,\n\n,"{table}\nx"\n'
        )
    routes = read_export_lines(spark, str(tmp_path), multiline).filter(
        "folder = 'routes'"
    )
    quoted_lines = [',"routes\nx"'] if multiline else [',"routes', 'x"']
    assert_rows(
        routes.select("line_id", "line_text"),
        enumerate(["id,text", "1,", "1,", "", *quoted_lines], 1),
    )
    routes.explain("formatted")
    assert "EqualTo(folder,routes)" in capsys.readouterr().out
