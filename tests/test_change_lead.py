from datetime import datetime, timezone

from odflow import schemas
from odflow.operators import change_lead, skew
from pyspark.sql import functions as F


def test_tasks_that_look_up_changed_segments_grow_with_the_rows(spark, monkeypatch):
    """Half of all rows belong to one booking, whose two segment numbers repeat."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    rows = [("LARGE" if n % 2 else f"B{n}", str(n % 4 // 2), "AAA", "BBB", "EY", "100", "EY", "2026-01-09") for n in range(1000)]
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    changes = spark.createDataFrame([(n, "D", at, at, *row[:2], *[None] * 6) for n, row in enumerate(rows)], schemas.CHANGES)
    found = change_lead.with_known_segments(changes, spark.createDataFrame(rows, schemas.SEGMENTS), changes)
    assert {(r.market.journey_origin, r.booked.fl_dt) for r in found.collect()} == {("AAA", "2026-01-09")}
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 1000
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(tasks) < 100
