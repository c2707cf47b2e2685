"""Each query that SQL can state is compared with its reference SQL run in DuckDB."""

import os

import pytest

from tidemark.plans import  marks

from .helpers import rows


def test_inclusive_cursor_adds_the_rows_at_the_cursor(spark, data_root):
    found = marks.changed_since(spark, os.path.join(data_root, "sf0.01")).collect()
    strict = {r.account_id for r in found if r.form == "strict"}
    inclusive = {r.account_id for r in found if r.form == "inclusive"}
    assert strict and strict < inclusive
