"""A small hand-worked data set that pins the report's arithmetic.

Every row is made up for the tests; each booking exercises one rule.
"""

from odflow import schemas
from odflow.sources.tables import OdTables

LOCATIONS = [
    ("AAA", "0.0.0N", "0.0.0E"),
    ("BBB", "0.0.0N", "90.0.0E"),
    ("CCC", "60.0.0N", "10.0.0E"),
    ("DDD", "30.0.0S", "10.0.0E"),
    ("EEE", "50.30.0N", "20.15.36W"),
    ("FFF", "10.0.0.N", "10.0.0.E"),
    ("GGG", "1.0.0N", "2.0.0E"),
    ("GGG", "1.0.0N", "2.0.0E"),
]

ROUTES = [
    ("R1", "AAA", "BBB", 1000),
    ("R2", "BBB", "CCC", 500),
    ("R3", "CCC", "DDD", None),
    ("R4", "CCC", "EEE", None),
    ("R5", "CCC", "ZZZ", None),
    ("R6", "BBB", "AAA", 1000),
    ("R7", "DDD", "EEE", 700),
    ("R8", "DDD", "EEE", 710),
    ("R9", "EEE", "AAA", 0),
    ("R10", "GGG", "AAA", 300),
]

EXCEPTIONS = [("AAA", "BBB"), ("BBB", "AAA"), ("BBB", "AAA")]

# booking, number, origin, destination, operating carrier
SEGMENTS = [
    ("P1", "1", "AAA", "BBB", "EY"),
    ("P2", "1", "AAA", "BBB", "EY"),
    ("P2", "2", "BBB", "CCC", "XA"),
    ("P3", "1", "BBB", "CCC", "XA"),
    ("P3", "2", "CCC", "DDD", "EY"),
    ("P4", "1", "CCC", "EEE", "EY"),
    ("P5", "1", "BBB", "CCC", "XA"),
    ("P5", "2", "CCC", "ZZZ", "XA"),
    ("P6", "1", "BBB", "AAA", None),
    ("P7", "1", "DDD", "EEE", "XA"),
    ("P8", "1", "CCC", "BBB", "EY"),
    ("P9", "1", "EEE", "AAA", "XA"),
    ("P10", "1", "GGG", "AAA", "XA"),
    (None, "1", "AAA", "BBB", "EY"),
]

EXPECTED_REPORT = [
    ("P1", "EY", "1", "R1", "R1", "AAA", "BBB", 1000, "AAA-EY-BBB", "AAA-EY-BBB", "Circuit rule", 1000, 1000),
    ("P2", "EY", "1", "R1", "R1", "AAA", "BBB", 1000, "AAA-EY-BBB", "AAA-EY-BBB", "Default rule", 1500, 1500),
    ("P2", "XA", "2", "R2", None, "BBB", "CCC", 500, "BBB-XA-CCC", None, "Default rule", 1500, None),
    ("P3", "XA", "1", "R2", None, "BBB", "CCC", 500, "BBB-XA-CCC", None, "Circuit rule", 500, None),
    ("P3", "EY", "2", "R3", "R3", "CCC", "DDD", None, "CCC-EY-DDD", "CCC-EY-DDD", "Circuit rule", 500, 500),
    ("P4", "EY", "1", "R4", "R4", "CCC", "EEE", None, "CCC-EY-EEE", "CCC-EY-EEE", "Default rule", 1529, 1529),
    ("P5", "XA", "1", "R2", None, "BBB", "CCC", 500, "BBB-XA-CCC", None, "Circuit rule", 499, None),
    ("P5", "XA", "2", "R5", None, "CCC", "ZZZ", None, "CCC-XA-ZZZ", None, "Circuit rule", 499, None),
    ("P6", None, "1", "R6", None, "BBB", "AAA", 1000, None, None, "Circuit rule", 1000, None),
    ("P6", None, "1", "R6", None, "BBB", "AAA", 1000, None, None, "Circuit rule", 1000, None),
    ("P7", "XA", "1", "R7", None, "DDD", "EEE", 700, "DDD-XA-EEE", None, "Default rule", 1410, None),
    ("P7", "XA", "1", "R8", None, "DDD", "EEE", 710, "DDD-XA-EEE", None, "Default rule", 1410, None),
    ("P9", "XA", "1", "R9", None, "EEE", "AAA", 0, "EEE-XA-AAA", None, "Default rule", 0, None),
    ("P10", "XA", "1", "R10", None, "GGG", "AAA", 300, "GGG-XA-AAA", None, "Default rule", 600, None),
    (None, "EY", "1", "R1", "R1", "AAA", "BBB", 1000, "AAA-EY-BBB", "AAA-EY-BBB", "Default rule", None, None),
]

EXPECTED_ROUTE_TOTALS = [
    ("R1", 3000), ("R2", 1500), ("R3", 0), ("R4", 1529), ("R5", -1),
    ("R6", 1000), ("R7", 700), ("R8", 710), ("R9", 0), ("R10", 600),
]

# origin, destination, declared argument order, compat (longitude first), corrected
EXPECTED_DISTANCES = [
    ("CCC", "EEE", 2162, 1529, 2162),
    ("AAA", "BBB", 0, 10007, 10007),
    ("CCC", "DDD", 10007, 0, 10007),
    ("CCC", "ZZZ", -1, -1, None),
    ("CCC", "FFF", -1, -1, 5559),
]


def golden_tables(spark) -> OdTables:
    segments = spark.createDataFrame(
        [(p, n, o, d, c, None, None, None) for p, n, o, d, c in SEGMENTS], schemas.SEGMENTS
    )
    routes = spark.createDataFrame(
        [(i, o, d, km, None, None, None, None) for i, o, d, km in ROUTES], schemas.ROUTES
    )
    return OdTables(
        segments=segments,
        routes=routes,
        exceptions=spark.createDataFrame(EXCEPTIONS, schemas.EXCEPTIONS),
        locations=spark.createDataFrame(LOCATIONS, schemas.LOCATIONS),
    )
