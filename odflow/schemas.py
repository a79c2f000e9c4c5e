"""Declared schemas of the input tables and of the report.

The reader checks stored tables against these before any work starts, so a
missing column or a changed type fails the job at load time.
"""

from pyspark.sql import types as T

SEGMENT_COLUMNS = [
    "PNRHash",
    "SEG_SEQ_NBR",
    "ORIG_AP_CD",
    "DESTN_AP_CD",
    "OPT_ALN_CD",
    "OPT_ALN_FLT_NBR",
    "MKT_ALN_CD",
    "fl_dt",
]

SEGMENTS = T.StructType([T.StructField(c, T.StringType()) for c in SEGMENT_COLUMNS])

ROUTES = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("airport_origin_code", T.StringType()),
        T.StructField("airport_destination_code", T.StringType()),
        T.StructField("distance_in_km", T.IntegerType()),
        T.StructField("distance_in_miles", T.DecimalType(14, 2)),
        T.StructField("source", T.StringType()),
        T.StructField("from_dt", T.DateType()),
        T.StructField("thru_dt", T.DateType()),
    ]
)

EXCEPTIONS = T.StructType(
    [T.StructField("orig", T.StringType()), T.StructField("dest", T.StringType())]
)

LOCATIONS = T.StructType(
    [
        T.StructField("ap_cd_val", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SEGMENT_COLUMNS]
)

TABLE_SCHEMAS = {
    "pnr_segments": SEGMENTS,
    "route_distances": ROUTES,
    "backtrack_exceptions": EXCEPTIONS,
    "airport_locations": LOCATIONS,
    "segment_changes": CHANGES,
}

# Names the original notebook job gave the four inputs.
ORIGINAL_VIEW_NAMES = {
    "pnr_segments": "pnr_sample",
    "route_distances": "distance_master",
    "backtrack_exceptions": "BacktrackExceptionmaster",
    "airport_locations": "Location_master",
}

# Segments matched to their route rows, and what a batch of them adds to its bookings' totals.
LEGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("PNRHash", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "OPT_ALN_CD", "ID", "airport_origin_code", "airport_destination_code")]
    + [T.StructField("distance_in_km", T.IntegerType()), T.StructField("weight", T.LongType())]
)
PARTIAL_TOTALS = T.StructType([T.StructField("PNRHash", T.StringType()), T.StructField("km", T.LongType()), T.StructField("shortest", T.IntegerType())])

REPORT = T.StructType(
    [
        T.StructField("PNR", T.StringType()),
        T.StructField("IssueAirlineCode", T.StringType()),
        T.StructField("SegSequenceNumber", T.StringType()),
        T.StructField("true_od", T.StringType()),
        T.StructField("online_od", T.StringType()),
        T.StructField("point_of_commencement", T.StringType()),
        T.StructField("point_of_finish", T.StringType()),
        T.StructField("distance_in_km", T.IntegerType()),
        T.StructField("true_od_iteinerary", T.StringType()),
        T.StructField("online_od_iteinerary", T.StringType()),
        T.StructField("true_od__break_reason", T.StringType()),
        T.StructField("true_od_distance", T.LongType()),
        T.StructField("online_od_distance", T.LongType()),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]
