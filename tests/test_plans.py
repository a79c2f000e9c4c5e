"""Physical plans of the flagship report: no Python, pruned scans, broadcast lookups."""

import re

from odflow import schemas
from odflow.operators import journeys
from odflow.operators.skew import HotKeys
from odflow.plans import report
from odflow.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, sf_small):
    plan = _plan(report.od_report(load_tables(spark, sf_small)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_report_reads_only_needed_segment_columns(spark, sf_small):
    plan = _plan(report.od_report(load_tables(spark, sf_small)))
    scans = [line for line in plan.splitlines() if "pnr_segments" in line]
    assert scans
    for line in scans:
        for unused in ("OPT_ALN_FLT_NBR", "MKT_ALN_CD", "fl_dt"):
            assert unused not in line


def test_segment_join_has_pushed_not_null_filters(spark, sf_small):
    plan = _plan(report.od_report(load_tables(spark, sf_small)))
    assert "IsNotNull(ORIG_AP_CD)" in plan and "IsNotNull(DESTN_AP_CD)" in plan


def test_report_scans_segments_once_without_hot_bookings(spark, sf_small):
    plan = _plan(report.od_report(load_tables(spark, sf_small), hot=HotKeys(("PNRHash",), ())))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "pnr_segments" in line]
    assert len(scans) == 1


def test_report_scans_segments_twice_with_hot_bookings(spark, sf_small):
    plan = _plan(report.od_report(load_tables(spark, sf_small)))
    assert sum("FileScan" in line and "pnr_segments" in line for line in plan.splitlines()) == 2


def test_journeys_shuffle_the_segments_once(spark, sf_small):
    segments = load_tables(spark, sf_small).segments.where("PNRHash is not null")
    top = segments.groupBy("PNRHash").count().orderBy("count", ascending=False).first()["PNRHash"]
    plan = _plan(journeys.journey_segments(segments.where(segments["PNRHash"] != top)))
    assert plan.count("Exchange hashpartitioning") == 1 and "ExistingRDD" not in plan


def test_compared_reports_move_each_booking_as_a_whole(spark):
    """Made-up rows: one booking holds most of them, one row has no booking, and one changes its number of copies."""
    def row(booking, route):
        return (booking, "EY", "1", route, None, "AAA", "BBB", 100, "AAA-EY-BBB", None, "rule", 100, None)

    same = [row("HOT", str(n)) for n in range(200)] + [row(f"B{n}", "1") for n in range(40)] + [row(None, "1")]
    old = spark.createDataFrame([*same, row("B1", "1"), row("HOT", "1"), row(None, "2")], schemas.REPORT)
    new = spark.createDataFrame([*same, row("B2", "2")], schemas.REPORT)
    found = report.compare_reports(old, new)
    assert {(r.PNR, r.true_od, r.old_copies, r.new_copies) for r in found.collect()} == {("B1", "1", 2, 1), ("HOT", "1", 2, 1), (None, "2", 1, 0), ("B2", "2", 0, 1)}
    assert re.search(r"hashpartitioning\(PNR#\d+, \d+\)", _plan(found))
