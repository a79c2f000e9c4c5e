"""True origin-and-destination trips: journeys cut where the routing turns into a circuit.

Whether a flight still belongs to a trip depends on where the trip began, and that on
the cuts before it. So the flights of a journey are folded in order, carrying the trips
so far. Journeys are spread over all tasks, also those of a booking reference that many
passengers share, and each holds only the flights that connect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.coordinates import great_circle_km
from odflow.operators import sequences
from odflow.operators.bookings import CIRCUIT_RULE, DEFAULT_RULE
from odflow.operators.changes import SEGMENT_SNAPSHOT_MERGE_SQL
from odflow.operators.distances import airport_coordinates
from odflow.operators.journeys import JOURNEY_ROWS_CTE
from odflow.operators.quality import QUARANTINE_SEGMENTS_SQL
from odflow.operators.routes import current_routes
from odflow.operators.skew import broadcast_if_small
from odflow.settings import HOST_CARRIER

TRIP_COLUMNS = [
    "PNR", "journey_no", "od_no", "point_of_commencement", "point_of_finish", "legs", "true_od_iteinerary", "online_od_iteinerary",
    "true_od__break_reason", "true_od_distance", "online_od_distance", "direct_displacement",
]


def _flights(journeys: DataFrame, routes: DataFrame, exceptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Journey rows with the coordinates of both ends, their km, and whether a trip may not be cut before them."""
    coords = broadcast_if_small(airport_coordinates(locations).select("ap_cd_val", F.struct("lat_deg", "lon_deg").alias("_at")), bound_by=locations)
    pair = [F.col("airport_origin_code").alias("ORIG_AP_CD"), F.col("airport_destination_code").alias("DESTN_AP_CD")]
    published = broadcast_if_small(current_routes(routes).select(*pair, F.col("distance_in_km").alias("_published")), bound_by=routes)
    exempt = exceptions.select(F.col("orig").alias("ORIG_AP_CD"), F.col("dest").alias("DESTN_AP_CD")).distinct().withColumn("_exempt", F.lit(True))
    rows = journeys
    for column, end in (("ORIG_AP_CD", "_from"), ("DESTN_AP_CD", "_to")):
        rows = rows.join(coords.select(F.col("ap_cd_val").alias(column), F.col("_at").alias(end)), column, "left")
    rows = rows.join(published, ["ORIG_AP_CD", "DESTN_AP_CD"], "left").join(broadcast_if_small(exempt, bound_by=exceptions), ["ORIG_AP_CD", "DESTN_AP_CD"], "left")
    return rows.withColumn("_km", F.coalesce("_published", _direct(F.col("_from"), F.col("_to"))).cast("long"))


def _direct(a: Column, b: Column) -> Column:
    return great_circle_km(a["lat_deg"], a["lon_deg"], b["lat_deg"], b["lon_deg"])


def true_od_trips(
    journeys: DataFrame, routes: DataFrame, exceptions: DataFrame, locations: DataFrame, host: str = HOST_CARRIER
) -> DataFrame:
    """One row per trip of the journeys that ``journey_rows`` gives, with ``is_online`` beside the report's columns.

    A new trip begins where the km flown since the trip's start, this flight included,
    exceed 1.6 times the direct distance from there to this flight's destination. Flights
    of exempt airport pairs, and comparisons with an unknown side, never begin one.
    """
    place = F.struct(
        F.col(sequences.POS).alias("pos"), F.col("ORIG_AP_CD").alias("start"), F.col("DESTN_AP_CD").alias("end"), F.col("OPT_ALN_CD").alias("carrier"),
        F.col("_from").alias("start_at"), F.col("_to").alias("end_at"), F.col("_km").alias("km"), F.coalesce("_exempt", F.lit(False)).alias("exempt"),
    )
    folded = _flights(journeys, routes, exceptions, locations).groupBy("PNRHash", "journey_no").agg(F.sort_array(F.collect_list(place)).alias("flights"))

    def trip(first: Column, flight: Column, km: Column, legs: Column, route: Column, online: Column) -> Column:
        hop = F.concat(route, F.lit("-"), flight["carrier"], F.lit("-"), flight["end"])
        online = online & F.coalesce(flight["carrier"] == host, F.lit(False))
        return F.struct(
            first["start"].alias("start"), first["start_at"].alias("start_at"), flight["end"].alias("end"), flight["end_at"].alias("end_at"),
            km.alias("km"), (legs + 1).alias("legs"), hop.alias("route"), online.alias("online"),
        )

    def step(trips: Column, flight: Column) -> Column:
        last = F.try_element_at(trips, F.lit(-1))
        km = last["km"] + flight["km"]
        # in tenths, so that the comparison is exact
        circuit = F.coalesce(km * 10 > _direct(last["start_at"], flight["end_at"]) * 16, F.lit(False)) & ~flight["exempt"]
        new = trip(flight, flight, flight["km"], F.lit(0).cast("long"), flight["start"], F.lit(True))
        longer = trip(last, flight, km, last["legs"], last["route"], last["online"])
        return F.when((F.size(trips) == 0) | circuit, F.concat(trips, F.array(new))).otherwise(F.concat(F.slice(trips, 1, F.greatest(F.size(trips) - 1, F.lit(0))), F.array(longer)))

    kinds = folded.schema["flights"].dataType.elementType
    ends = kinds["start_at"].dataType.simpleString()
    none = F.array().cast(f"array<struct<start:string,start_at:{ends},end:string,end_at:{ends},km:bigint,legs:bigint,route:string,online:boolean>>")
    trips = folded.select("PNRHash", "journey_no", F.aggregate("flights", none, step).alias("_trips"))
    trips = trips.select(F.col("PNRHash").alias("PNR"), "journey_no", F.size("_trips").alias("_n"), F.posexplode("_trips").alias("_k", "_trip"))
    online = F.col("_trip.online")
    return trips.select(
        "PNR", "journey_no", (F.col("_k") + 1).alias("od_no"), F.col("_trip.start").alias("point_of_commencement"), F.col("_trip.end").alias("point_of_finish"), "_trip.legs",
        F.col("_trip.route").alias("true_od_iteinerary"), F.when(online, F.col("_trip.route")).alias("online_od_iteinerary"),
        F.when(F.col("_k") + 1 < F.col("_n"), CIRCUIT_RULE).otherwise(DEFAULT_RULE).alias("true_od__break_reason"),
        F.col("_trip.km").alias("true_od_distance"), F.when(online, F.col("_trip.km")).alias("online_od_distance"),
        _direct(F.col("_trip.start_at"), F.col("_trip.end_at")).alias("direct_displacement"), online.alias("is_online"),
    )


def trip_markets(trips: DataFrame) -> DataFrame:
    """Per origin and destination of the trips: their number, bookings, host and circuit trips, and the km flown."""
    return trips.groupBy("point_of_commencement", "point_of_finish").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("PNR").alias("bookings"),
        F.count_if("is_online").alias("online_trips"),
        F.count_if(F.col("true_od__break_reason") == CIRCUIT_RULE).alias("circuit_trips"),
        F.sum("true_od_distance").alias("flown_km"),
    )


# DuckDB SQL stating the result over tables named as the inputs: a recursive walk
# along each journey instead of a fold.

_GC = duckdb_sql.great_circle_km
TRUE_OD_REPORT_SQL = f"""
WITH RECURSIVE {JOURNEY_ROWS_CTE.strip()}, {duckdb_sql.AIRPORT_COORDINATES_CTE.strip()},
cur AS (SELECT * FROM route_distances
        QUALIFY row_number() OVER (PARTITION BY airport_origin_code, airport_destination_code ORDER BY from_dt DESC, ID ASC) = 1),
l AS (SELECT j.PNRHash, j.journey_no, row_number() OVER (PARTITION BY j.PNRHash, j.journey_no ORDER BY pos) AS k,
             ORIG_AP_CD AS o, DESTN_AP_CD AS d, OPT_ALN_CD AS c, a.lat_deg AS alat, a.lon_deg AS alon, b.lat_deg AS blat, b.lon_deg AS blon,
             CAST(coalesce(cur.distance_in_km, {_GC('a.lat_deg', 'a.lon_deg', 'b.lat_deg', 'b.lon_deg')}) AS BIGINT) AS km,
             EXISTS (SELECT 1 FROM backtrack_exceptions x WHERE x.orig = j.ORIG_AP_CD AND x.dest = j.DESTN_AP_CD) AS exempt
      FROM journeys j LEFT JOIN coords a ON j.ORIG_AP_CD = a.ap_cd_val LEFT JOIN coords b ON j.DESTN_AP_CD = b.ap_cd_val
      LEFT JOIN cur ON j.ORIG_AP_CD = cur.airport_origin_code AND j.DESTN_AP_CD = cur.airport_destination_code),
walk AS (
  SELECT PNRHash, journey_no, k, 1 AS od_no, o AS s, alat AS slat, alon AS slon, km AS flown FROM l WHERE k = 1
  UNION ALL
  SELECT PNRHash, journey_no, k, CASE WHEN cut THEN od_no + 1 ELSE od_no END, CASE WHEN cut THEN o ELSE s END,
         CASE WHEN cut THEN alat ELSE slat END, CASE WHEN cut THEN alon ELSE slon END, CASE WHEN cut THEN km ELSE flown + km END
  FROM (SELECT l.*, w.od_no, w.s, w.slat, w.slon, w.flown,
               NOT l.exempt AND coalesce(10 * (w.flown + l.km) > 16 * {_GC('w.slat', 'w.slon', 'l.blat', 'l.blon')}, false) AS cut
        FROM walk w JOIN l ON l.PNRHash = w.PNRHash AND l.journey_no = w.journey_no AND l.k = w.k + 1)
),
t AS (SELECT w.PNRHash, w.journey_no, w.od_no, arg_min_null(l.o, l.k) AS o, arg_max_null(l.d, l.k) AS d, count(*) AS legs,
             CASE WHEN count(l.o) = count(*) AND count(l.d) = count(*) AND count(l.c) = count(*)
                  THEN arg_min(l.o, l.k) || '-' || string_agg(l.c || '-' || l.d, '-' ORDER BY l.k) END AS way,
             bool_and(coalesce(l.c = 'EY', false)) AS online, CASE WHEN count(l.km) = count(*) THEN CAST(sum(l.km) AS BIGINT) END AS km
      FROM walk w JOIN l USING (PNRHash, journey_no, k) GROUP BY 1, 2, 3)
SELECT t.PNRHash AS PNR, journey_no, od_no, o AS point_of_commencement, d AS point_of_finish, legs, way AS true_od_iteinerary,
       CASE WHEN online THEN way END AS online_od_iteinerary,
       CASE WHEN od_no < max(od_no) OVER (PARTITION BY t.PNRHash, journey_no) THEN 'Circuit rule' ELSE 'Default rule' END AS true_od__break_reason,
       km AS true_od_distance, CASE WHEN online THEN km END AS online_od_distance,
       {_GC('a.lat_deg', 'a.lon_deg', 'b.lat_deg', 'b.lon_deg')} AS direct_displacement
FROM t LEFT JOIN coords a ON t.o = a.ap_cd_val LEFT JOIN coords b ON t.d = b.ap_cd_val
"""

_USABLE = QUARANTINE_SEGMENTS_SQL.replace("reason IS NOT NULL", "reason IS NULL")
TRUE_OD_NIGHTLY_RUN_SQL = f"""
WITH pnr_segments AS (
  WITH pnr_segments AS ({SEGMENT_SNAPSHOT_MERGE_SQL}) SELECT * EXCLUDE (reason) FROM ({_USABLE}))
SELECT point_of_commencement, point_of_finish, count(*) AS trips, count(DISTINCT PNR) AS bookings,
       count(online_od_iteinerary) AS online_trips, count(*) FILTER (WHERE true_od__break_reason = 'Circuit rule') AS circuit_trips,
       CAST(sum(true_od_distance) AS BIGINT) AS flown_km
FROM ({TRUE_OD_REPORT_SQL}) GROUP BY 1, 2
"""
