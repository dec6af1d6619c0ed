"""Tests for reading raw and CSV files. All malformed lines are synthetic test data."""

import csv
import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st
from halfstar.sources.lines import read_lines, unpack_files, unpack_lines
from halfstar.sources.raw import read_ratings
from tests.support import assert_rows, make_df, write_lines

EDGE_CASE_TEXT = st.none() | st.text(alphabet='",\\# \tNé', max_size=5)


@pytest.mark.parametrize("step", [1, -1])
def test_unpacking_preserves_leading_bom_regardless_of_line_order(spark, step):
    rows = [
        ("\ufeff1::2::3::4", "a"),
        ("\ufeff", "b"),
        ("\ufeff\ufeffx", "a"),
        ("5::6::1::8", "a"),
    ]
    archive = make_df(spark, rows[::step], "line string, file_name string").coalesce(1)
    assert_rows(read_lines(spark, unpack_lines(archive)), [row[:1] for row in rows])
    assert_rows(read_lines(spark, unpack_files(archive)), rows)


def test_read_ratings_supports_custom_delimiter(spark, tmp_path):
    files = write_lines(
        tmp_path / "ratings.dat", ["1|2|3|4", " 5|6|1.5|7", "1::2::3::4"]
    )
    assert_rows(read_ratings(spark, files, "|").rows, [(1, 2, 3.0, 4), (5, 6, 1.5, 7)])
