"""How journey markets behave: by distance, month by month and by routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.text import iso_date
from odflow.operators import sequences
from odflow.operators.journeys import HOST_JOURNEY_SHARE_SQL
from odflow.operators.routes import current_routes
from odflow.operators.skew import broadcast_if_small
from odflow.settings import HOST_CARRIER

MARKET = ["journey_origin", "journey_destination"]
BAND_KM = 1000


def market_distance_bands(circuity: DataFrame) -> DataFrame:
    """Journeys, markets and average circuity per band of 1,000 km of direct distance.

    Journeys of unknown distance form a band of their own.
    """
    band = (F.floor(F.col("direct_km") / BAND_KM) * BAND_KM).cast("long").alias("band_from_km")
    per_market = circuity.groupBy(band, *MARKET).agg(
        F.count(F.lit(1)).alias("n"), F.sum("circuity").alias("total"), F.count("circuity").alias("known")
    )
    return per_market.groupBy("band_from_km").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum("n").alias("journeys"),
        F.when(F.sum("known") > 0, F.sum("total") / F.sum("known")).alias("avg_circuity"),
    )


def journey_market_trend(journeys: DataFrame) -> DataFrame:
    """Journeys per market and month beside those of the month before.

    A month without journeys is there if the one before had some. Each month's
    count is also handed on to the next, so one aggregate gives both.
    """
    start = F.min_by("fl_dt", sequences.POS)
    month = F.trunc(iso_date("fl_dt"), "month")
    firsts = journeys.groupBy("PNRHash", "journey_no", *MARKET).agg(start.alias("fl_dt")).select(*MARKET, month.alias("month"))
    counts = firsts.where("month is not null").groupBy(*MARKET, "month").agg(F.count(F.lit(1)).alias("n"))
    handed_on = counts.where("month < date'9999-12-01'").select(*MARKET, F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.col("n").alias("before"))
    both = counts.select(*MARKET, "month", F.col("n").alias("now"), F.lit(0).alias("before")).unionByName(handed_on)
    totals = both.groupBy(*MARKET, "month").agg(F.sum("now").alias("journeys"), F.sum("before").alias("previous_journeys"))
    return totals.withColumn("change", F.col("journeys") - F.col("previous_journeys"))


def market_routings(journeys: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Every routing flown in a market, with its journeys, share and rank.

    A routing is the journey's airports in order.
    """
    stops = F.sort_array(F.collect_list(F.struct(sequences.POS, F.col("DESTN_AP_CD").alias("stop"))))
    online = F.bool_and(F.coalesce(F.col("OPT_ALN_CD") == host, F.lit(False)))
    known = journeys.where(F.col("journey_origin").isNotNull() & F.col("journey_destination").isNotNull())
    flown = known.groupBy("PNRHash", "journey_no", *MARKET).agg(stops.alias("stops"), online.alias("online"))
    routing = F.concat_ws("-", F.col("journey_origin"), F.col("stops.stop")).alias("routing")
    counts = flown.groupBy(*MARKET, routing).agg(
        F.count(F.lit(1)).alias("journeys"), F.count_distinct("PNRHash").alias("bookings"), F.count_if("online").alias("online_journeys")
    )
    market = Window.partitionBy(*MARKET)
    return counts.withColumn("share", F.col("journeys") / F.sum("journeys").over(market)).withColumn(
        "routing_rank", F.row_number().over(market.orderBy(F.desc("journeys"), "routing"))
    )


def host_market_potential(shares: DataFrame, segments: DataFrame, routes: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Markets with journeys on other carriers that the host's own flights link, directly or by one connection.

    shares is the result of ``host_journey_share``. Of several connections the shortest counts.
    """
    flown = segments.where((F.col("OPT_ALN_CD") == host) & F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull())
    flown = flown.select(F.col("ORIG_AP_CD").alias("airport_origin_code"), F.col("DESTN_AP_CD").alias("airport_destination_code")).distinct()
    known = current_routes(routes).select("airport_origin_code", "airport_destination_code", F.col("distance_in_km").cast("long").alias("km"))
    pairs = flown.join(known, ["airport_origin_code", "airport_destination_code"], "left").toDF("a", "b", "km").checkpoint()
    pairs = broadcast_if_small(pairs)
    first, second = pairs.toDF("journey_origin", "via", "km"), pairs.toDF("via", "journey_destination", "more_km")
    open_markets = shares.where("journey_origin <> journey_destination and journeys > online_journeys")
    open_markets = open_markets.select(*MARKET, (F.col("journeys") - F.col("online_journeys")).alias("open_journeys"))
    direct = open_markets.join(pairs.toDF(*MARKET, "km"), MARKET).select(*MARKET, "open_journeys", F.lit(1).alias("host_legs"), F.lit(None).cast("string").alias("via"), F.col("km").alias("host_km"))
    connected = open_markets.join(first, "journey_origin").join(second, ["via", "journey_destination"])
    connected = connected.select(*MARKET, "open_journeys", F.lit(2).alias("host_legs"), "via", (F.col("km") + F.col("more_km")).alias("host_km"))
    best = F.min_by(F.struct("host_legs", "via", "host_km"), F.struct("host_legs", F.col("host_km").isNull().alias("unknown"), "host_km", "via"))
    return direct.union(connected).groupBy(*MARKET, "open_journeys").agg(best.alias("best")).select(*MARKET, "open_journeys", "best.*")


# DuckDB SQL stating the result over tables named as the inputs.

HOST_MARKET_POTENTIAL_SQL = f"""
WITH shares AS ({HOST_JOURNEY_SHARE_SQL}),
cur AS (SELECT * FROM route_distances
        QUALIFY row_number() OVER (PARTITION BY airport_origin_code, airport_destination_code ORDER BY from_dt DESC, ID ASC) = 1),
p AS (SELECT s.o, s.d, cur.distance_in_km AS km
      FROM (SELECT DISTINCT ORIG_AP_CD AS o, DESTN_AP_CD AS d FROM pnr_segments WHERE OPT_ALN_CD = 'EY' AND ORIG_AP_CD IS NOT NULL AND DESTN_AP_CD IS NOT NULL) s
      LEFT JOIN cur ON cur.airport_origin_code = s.o AND cur.airport_destination_code = s.d),
ways AS (SELECT o, d, 1 AS host_legs, NULL AS via, km FROM p UNION ALL SELECT a.o, b.d, 2, a.d, a.km + b.km FROM p a JOIN p b ON a.d = b.o)
SELECT journey_origin, journey_destination, journeys - online_journeys AS open_journeys, host_legs, via, CAST(km AS BIGINT) AS host_km
FROM shares JOIN ways ON o = journey_origin AND d = journey_destination
WHERE journey_origin <> journey_destination AND journeys > online_journeys
QUALIFY row_number() OVER (PARTITION BY journey_origin, journey_destination ORDER BY host_legs, km NULLS LAST, via) = 1
"""
