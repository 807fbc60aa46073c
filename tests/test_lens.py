"""The report lens: trailing days, market and category."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from rankflow.operators.lifecycle import apply_lens


@pytest.fixture(scope="module")
def stored_days(spark):
    """Forty days ending 2024-02-09, stored by date; the market of the newest day has no music (made-up rows)."""
    path = tempfile.mkdtemp(prefix="rankflow-case-", dir="/tmp") + "/history"
    spark.sql("""
        SELECT date_add(DATE'2024-01-01', CAST(id AS INT)) AS fetch_date, id,
          CASE WHEN id = 39 THEN 'CA' ELSE 'US' END AS region_code,
          CASE WHEN id = 39 THEN 'Gaming' ELSE 'Music' END AS category_name FROM range(40)
    """).write.partitionBy("fetch_date").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("days", [7, 14, 28])
def test_trailing_days_end_at_the_newest_date(stored_days, days):
    kept = {r.id for r in apply_lens(stored_days, last_days=days).collect()}
    assert kept == set(range(40 - days, 40))
    # The newest date counts before the market and category filters.
    assert apply_lens(stored_days, market="US", category="Music", last_days=days).count() == days - 1


def test_trailing_days_prune_stored_dates(stored_days):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        apply_lens(stored_days, last_days=7).explain("formatted")
    assert any("PartitionFilters" in line and ">= date_sub(Subquery" in line for line in plan.getvalue().splitlines())


def test_other_spans_are_refused(stored_days):
    with pytest.raises(ValueError, match="last_days"):
        apply_lens(stored_days, last_days=5)
    assert apply_lens(stored_days).count() == 40
