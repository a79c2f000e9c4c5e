from pyspark.sql import functions as F

from odflow import schemas
from odflow.operators import bookings, distances
from odflow.plans import report
from odflow.sources.tables import OdTables, load_tables
from tests.conftest import as_bag
from tests.golden import golden_tables


def test_row_order_and_partitioning_do_not_matter(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    base = report.od_report(t).collect()
    shuffled = t.segments.repartition(13).orderBy(F.rand(3))
    again = report.od_report(OdTables(shuffled, t.routes.repartition(3), t.exceptions, t.locations)).collect()
    assert as_bag(base) == as_bag(again)


def test_interactive_equals_saved_with_unique_airports(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    unique = t.locations.dropDuplicates(["ap_cd_val"])
    tables = OdTables(t.segments, t.routes, t.exceptions, unique)
    assert as_bag(report.od_report_interactive(tables).collect()) == as_bag(report.od_report(tables).collect())


def test_changes_free_merge_is_the_report(spark, sf_small):
    from odflow.operators import changes

    t = load_tables(spark, sf_small, with_changes=True)
    no_changes = t.changes.limit(0)
    merged = changes.segment_snapshot_merge(t.segments, no_changes)
    assert as_bag(report.od_report(OdTables(merged, t.routes, t.exceptions, t.locations)).collect()) == as_bag(
        report.od_report(t).collect()
    )


def test_route_totals_join_on_booking_id_matches_only_equal_ids(spark):
    t = golden_tables(spark)
    # a booking whose reference happens to equal a route id, made up for the test
    extra = spark.createDataFrame([("R2", "1", "AAA", "BBB", "EY", None, None, None)], schemas.SEGMENTS)
    weights = distances.resolved_route_distances(t.routes, t.locations)
    legs = bookings.weighted_legs(t.segments.unionByName(extra), weights)
    totals = bookings.route_total_distance(t.segments.unionByName(extra), weights)
    joined = report.attach_route_totals(legs, totals)
    matched = {r.PNRHash: r.total_journey_distance for r in joined.filter(F.col("total_journey_distance").isNotNull()).collect()}
    assert matched == {"R2": 1500}
    assert joined.count() == legs.count()
