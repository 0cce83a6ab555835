"""feedlake: load operational feeds into queryable Parquet tables with Spark.

The library turns the raw feeds of a SQL-on-Hadoop cluster (query history API
responses and JSON dumps, coordinator query listings, query profile pages),
zipped geolocation CSV archives and antivirus scan logs into typed tables, and
builds the reports a platform team runs over them.  Every job is a DataFrame
plan: parsing, routing, deduplication and aggregation run inside Spark.
"""

__version__ = "0.1.0"
