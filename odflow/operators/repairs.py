"""Fill in what booking segments lack from the flights before and after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.quality import CLEAN_SEGMENTS_SQL, clean_segments, standard_segments
from odflow.operators.skew import HotKeys, find_hot_keys

CLEANED = ["PNRHash", "seq", "ORIG_AP_CD", "DESTN_AP_CD", "OPT_ALN_CD", "flight_number", "MKT_ALN_CD", "flight_date"]


def _large_unchanged(segments: DataFrame) -> HotKeys:
    """Bookings with very many rows that use a number twice, and rows without a booking if they are many."""
    rows = standard_segments(segments)
    hot = find_hot_keys(rows, ["PNRHash"])
    row = F.struct(*[c for c in CLEANED if c not in ("PNRHash", "seq")])
    numbered = rows.where(F.col("PNRHash").isin([k for k, _ in hot.rows if k is not None]) & F.col("seq").isNotNull())
    # copies of a row count once, so only different rows repeat a number
    repeated = numbered.groupBy("PNRHash", "seq").agg(F.min(row).alias("low"), F.max(row).alias("high")).where("low <> high")
    mixed = {r["PNRHash"] for r in repeated.select("PNRHash").distinct().collect()} if hot else set()
    return HotKeys(hot.columns, tuple(r for r in hot.rows if r[0] is None or r[0] in mixed), hot.total)


def repaired_segments(segments: DataFrame) -> DataFrame:
    """The rows that ``clean_segments`` gives, with missing airports and segment numbers filled in, and ``repaired``.

    An airport comes from the flight before or after. A row without a number takes the
    one free place in its booking that it connects on both sides, if no other row fits
    there. Known values stay, and so do bookings that use a number twice. The segments are
    moved once, to those of the same booking.
    """
    large = _large_unchanged(segments)
    booking = ["PNRHash", "_salt"]
    order, whole = Window.partitionBy(*booking).orderBy("seq"), Window.partitionBy(*booking)
    # rows without a number come first, so that those with one follow each other
    before, after = F.lag(F.struct("seq", "DESTN_AP_CD")).over(order), F.lead(F.struct("seq", "ORIG_AP_CD")).over(order)
    rows = clean_segments(segments, large).withColumns({"_before": before, "_after": after})
    mixed = F.coalesce(F.max(F.col("_before.seq") == F.col("seq")).over(whole), F.lit(False))
    changes = F.col("PNRHash").isNotNull() & ~F.col("PNRHash").isin([k for k, _ in large.rows if k is not None]) & ~mixed

    # a free place lies between two airports, as does a row without a number
    unnumbered, gap = F.col("seq").isNull(), F.col("_after.seq") == F.col("seq") + 2
    rows = rows.withColumns({
        "_changes": changes,
        "_from": F.when(unnumbered, F.col("ORIG_AP_CD")).when(gap, F.col("DESTN_AP_CD")),
        "_to": F.when(unnumbered, F.col("DESTN_AP_CD")).when(gap, F.col("_after.ORIG_AP_CD")),
        "_free": F.when(gap, F.col("seq") + 1),
    })
    place = Window.partitionBy(*booking, "_from", "_to")
    # a place is taken only if one row and one gap have these two airports
    fits = (F.count("_free").over(place) == 1) & (F.count_if(unnumbered).over(place) == 1) & F.col("_from").isNotNull() & F.col("_to").isNotNull()
    rows = rows.withColumn("_place", F.when(fits, F.max("_free").over(place)))

    filled = {
        "seq": F.col("_place"),
        "ORIG_AP_CD": F.when(F.col("_before.seq") == F.col("seq") - 1, F.col("_before.DESTN_AP_CD")),
        "DESTN_AP_CD": F.when(F.col("_after.seq") == F.col("seq") + 1, F.col("_after.ORIG_AP_CD")),
    }
    new = {c: F.when(F.col("_changes") & F.col(c).isNull(), value) for c, value in filled.items()}
    repaired = new["seq"].isNotNull() | new["ORIG_AP_CD"].isNotNull() | new["DESTN_AP_CD"].isNotNull()
    return rows.select(*[F.coalesce(c, new[c]).alias(c) if c in new else F.col(c) for c in CLEANED], repaired.alias("repaired"))


# DuckDB SQL stating the result over tables named as the inputs.

REPAIRED_SEGMENTS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS id FROM ({CLEAN_SEGMENTS_SQL})),
k AS (SELECT * FROM s WHERE PNRHash IS NOT NULL AND PNRHash NOT IN
      (SELECT PNRHash FROM s WHERE PNRHash IS NOT NULL AND seq IS NOT NULL GROUP BY PNRHash, seq HAVING count(*) > 1)),
fits AS (SELECT r.id, r.PNRHash, a.seq + 1 AS n FROM k r
         JOIN k a ON a.PNRHash = r.PNRHash AND a.DESTN_AP_CD = r.ORIG_AP_CD
         JOIN k b ON b.PNRHash = r.PNRHash AND b.seq = a.seq + 2 AND b.ORIG_AP_CD = r.DESTN_AP_CD
         WHERE r.seq IS NULL AND NOT EXISTS (SELECT 1 FROM k x WHERE x.PNRHash = r.PNRHash AND x.seq = a.seq + 1)),
one AS (SELECT * FROM fits QUALIFY count(*) OVER (PARTITION BY id) = 1 AND count(*) OVER (PARTITION BY PNRHash, n) = 1),
f AS (SELECT s.PNRHash, coalesce(s.seq, one.n) AS seq, coalesce(s.ORIG_AP_CD, a.DESTN_AP_CD) AS ORIG_AP_CD, coalesce(s.DESTN_AP_CD, b.ORIG_AP_CD) AS DESTN_AP_CD,
             s.OPT_ALN_CD, s.flight_number, s.MKT_ALN_CD, s.flight_date, s.seq AS was, s.ORIG_AP_CD AS o, s.DESTN_AP_CD AS d
      FROM s LEFT JOIN one USING (id) LEFT JOIN k ON k.id = s.id
      LEFT JOIN k a ON a.PNRHash = k.PNRHash AND a.seq = k.seq - 1 LEFT JOIN k b ON b.PNRHash = k.PNRHash AND b.seq = k.seq + 1)
SELECT PNRHash, CAST(seq AS INTEGER) AS seq, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, flight_number, MKT_ALN_CD, flight_date,
       (was IS NULL AND seq IS NOT NULL) OR (o IS NULL AND ORIG_AP_CD IS NOT NULL) OR (d IS NULL AND DESTN_AP_CD IS NOT NULL) AS repaired
FROM f
"""
