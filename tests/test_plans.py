"""Plan checks: no Python in report plans, one series shuffle for the history, pruned scans."""

from __future__ import annotations

import pytest

from rankflow.plans import boards, content, monitoring
from rankflow.plans.common import load_history


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    boards.rising_items, boards.board_transitions, boards.cohort_survival, boards.pulse_kpis,
    content.channel_momentum, content.market_distinctiveness, content.item_reach,
    monitoring.collection_gaps, monitoring.enrichment_coverage, monitoring.health_verdict,
])
def test_reports_run_in_the_jvm(spark, sf001, report):
    text = plan_text(report(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_history_shuffles_board_rows_once_on_the_series(spark, sf001):
    hist = load_history(spark, sf001)
    text = hist._jdf.queryExecution().executedPlan().toString()
    series_exchanges = [line for line in text.splitlines()
                        if "Exchange hashpartitioning(id" in line and "region_code" in line]
    assert len(series_exchanges) == 1


def test_history_scan_reads_only_needed_columns(spark, sf001):
    hist = load_history(spark, sf001).select("id", "region_code", "rank_movement")
    text = hist._jdf.queryExecution().executedPlan().toString()
    assert "description" not in text and "tags" not in text and "content_details" not in text
