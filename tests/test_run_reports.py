"""Counts of a run and the published row order."""

from __future__ import annotations

from deedflow.plans import jobs
from deedflow.plans.transactions import DeedRun


def test_both_reports_count_alike(spark, odd):
    steps = {r["metric"]: r["value"] for r in jobs.step_report_job(spark, odd).collect()}
    audit = {r["metric"]: r["value"] for r in jobs.audit_row_counts_job(spark, odd).collect()}
    assert len(audit) == 10
    shared = audit.keys() & steps.keys()
    assert len(shared) == 6 and {k: steps[k] for k in shared} == {k: audit[k] for k in shared}
    assert audit["deduped_rows"] == steps["deeds_after"] <= steps["deeds_before"] == audit["prepared_rows"] <= audit["raw_rows"]
    assert audit["sales_after_dedupe"] == steps["sales_after"] == sum(n for k, n in steps.items() if k.startswith("linked_"))
    assert steps["deeds_before"] == steps["raw_rows"] - steps["dropped_empty"] - steps["dropped_without_description"]


def test_positions_follow_category_then_project_text(spark, odd):
    table = DeedRun(spark, odd).order_keys().collect()
    rank = {"Sale": 0, "Lease": 1}
    expected = sorted(table, key=lambda r: (rank.get(r["property_category"], 2), r["property_category"] == "Sale" and r["index"] is None, r["index"] or "", r["row_seq"]))
    found = {r["row_seq"]: r["position"] for r in jobs.order_transactions_job(spark, odd).collect()}
    assert found == {r["row_seq"]: k for k, r in enumerate(expected, 1)}
    assert {r["property_category"] for r in table} >= {"Sale", "Lease", "Other"}
