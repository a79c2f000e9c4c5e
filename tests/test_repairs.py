from odflow import schemas
from odflow.operators import repairs


def _row(booking, number, origin, destination, carrier="EY"):
    return (booking, number, origin, destination, carrier, "100", carrier, "2026-01-01")


def test_repairs_move_the_segments_once(spark):
    segments = [_row("A", "1", "AUH", None), _row("A", "2", "LHR", "JFK"), _row("A", None, "JFK", "BOS"), _row("A", "4", "BOS", "SFO")]
    found = repairs.repaired_segments(spark.createDataFrame(segments * 2, schemas.SEGMENTS))
    assert sorted((r.seq, r.ORIG_AP_CD, r.DESTN_AP_CD, r.repaired) for r in found.collect()) == [
        (1, "AUH", "LHR", True), (2, "LHR", "JFK", False), (3, "JFK", "BOS", True), (4, "BOS", "SFO", False)
    ]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_bookings_are_repaired_only_if_no_number_repeats(spark):
    """ONE and TWO hold most rows; in TWO two different rows have the number 7, in ONE only copies."""
    many = [_row(b, str(n), "AAA", None if n == 5 else "BBB") for b in ("ONE", "TWO") for n in range(300)]
    small = [_row(f"S{n}", "1", "AAA", "BBB") for n in range(50)]
    rows = [*many, many[7], _row("TWO", "7", "AAA", "BBB", "BA"), *small, *[_row(None, str(n), None, "BBB") for n in range(200)]]
    found = repairs.repaired_segments(spark.createDataFrame(rows, schemas.SEGMENTS)).cache()
    assert found.count() == 600 + 1 + 50 + 200
    assert [(r.PNRHash, r.seq, r.DESTN_AP_CD) for r in found.where("repaired").collect()] == [("ONE", 5, "AAA")]
