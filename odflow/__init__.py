"""odflow: origin-and-destination analytics for airline bookings on Apache Spark.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scans and
plan broadcast or shuffle joins by size.
"""

__version__ = "0.1.0"
