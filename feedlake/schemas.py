"""Table layouts of the history, profile and scan-log tables.

The three history tables share 13 top-level fields; they differ in the
attribute names kept under ``attributes`` and in the type of ``rowsProduced``
(text for DDL, bigint otherwise).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Attribute names kept in history_query, in schema order (45 names).
QUERY_ATTRIBUTES = [
    "admission_result", "bytes_streamed", "client_fetch_wait_time",
    "client_fetch_wait_time_percentage", "connected_user", "delegated_user",
    "estimated_per_node_peak_memory", "file_formats", "hdfs_average_scan_range",
    "hdfs_bytes_read", "hdfs_bytes_read_from_cache", "hdfs_bytes_read_from_cache_percentage",
    "hdfs_bytes_read_local", "hdfs_bytes_read_local_percentage", "hdfs_bytes_read_remote",
    "hdfs_bytes_read_remote_percentage", "hdfs_bytes_read_short_circuit",
    "hdfs_bytes_read_short_circuit_percentage", "hdfs_scanner_average_bytes_read_per_second",
    "impala_version", "memory_accrual", "memory_aggregate_peak", "memory_per_node_peak",
    "memory_per_node_peak_node", "memory_spilled", "network_address", "oom", "original_user",
    "planning_wait_time", "planning_wait_time_percentage", "pool", "query_status",
    "session_id", "session_type", "stats_corrupt", "stats_missing", "thread_cpu_time",
    "thread_cpu_time_percentage", "thread_network_receive_wait_time",
    "thread_network_receive_wait_time_percentage", "thread_network_send_wait_time",
    "thread_network_send_wait_time_percentage", "thread_storage_wait_time",
    "thread_storage_wait_time_percentage", "thread_total_time",
]

# Attribute names kept in history_ddl, in schema order (18 names).
DDL_ATTRIBUTES = [
    "admission_result", "client_fetch_wait_time", "client_fetch_wait_time_percentage",
    "connected_user", "ddl_type", "delegated_user", "file_formats", "impala_version",
    "network_address", "oom", "original_user", "planning_wait_time",
    "planning_wait_time_percentage", "query_status", "session_id", "session_type",
    "stats_corrupt", "stats_missing",
]

# Attribute names kept in history_dml, in schema order (45 names).
DML_ATTRIBUTES = [
    "admission_result", "bytes_streamed", "client_fetch_wait_time",
    "client_fetch_wait_time_percentage", "connected_user", "estimated_per_node_peak_memory",
    "file_formats", "hdfs_average_scan_range", "hdfs_bytes_read", "hdfs_bytes_read_from_cache",
    "hdfs_bytes_read_from_cache_percentage", "hdfs_bytes_read_local",
    "hdfs_bytes_read_local_percentage", "hdfs_bytes_read_remote",
    "hdfs_bytes_read_remote_percentage", "hdfs_bytes_read_short_circuit",
    "hdfs_bytes_read_short_circuit_percentage", "hdfs_bytes_written",
    "hdfs_scanner_average_bytes_read_per_second", "impala_version", "memory_accrual",
    "memory_aggregate_peak", "memory_per_node_peak", "memory_per_node_peak_node",
    "network_address", "oom", "original_user", "planning_wait_time",
    "planning_wait_time_percentage", "pool", "query_status", "rows_inserted", "session_id",
    "session_type", "stats_corrupt", "stats_missing", "thread_cpu_time",
    "thread_cpu_time_percentage", "thread_network_receive_wait_time",
    "thread_network_receive_wait_time_percentage", "thread_network_send_wait_time",
    "thread_network_send_wait_time_percentage", "thread_storage_wait_time",
    "thread_storage_wait_time_percentage", "thread_total_time",
]

# Every attribute any history table keeps, sorted (48 names).
ALL_ATTRIBUTES = sorted(set(QUERY_ATTRIBUTES) | set(DDL_ATTRIBUTES) | set(DML_ATTRIBUTES))

# The value of queryType that routes a record to each history table.
HISTORY_TABLES = {"QUERY": "history_query", "DDL": "history_ddl", "DML": "history_dml"}

ATTRIBUTES_BY_TYPE = {"QUERY": QUERY_ATTRIBUTES, "DDL": DDL_ATTRIBUTES, "DML": DML_ATTRIBUTES}


def attributes_type(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def history_schema(query_type: str) -> T.StructType:
    """The 13-field schema of the history table for ``query_type``."""
    rows_type = T.StringType() if query_type == "DDL" else T.LongType()
    return T.StructType([
        T.StructField("attributes", attributes_type(ATTRIBUTES_BY_TYPE[query_type])),
        T.StructField("coordinator", T.StructType([T.StructField("hostId", T.StringType())])),
        T.StructField("database", T.StringType()),
        T.StructField("detailsAvailable", T.BooleanType()),
        T.StructField("durationMillis", T.LongType()),
        T.StructField("endTime", T.StringType()),
        T.StructField("queryId", T.StringType()),
        T.StructField("queryState", T.StringType()),
        T.StructField("queryType", T.StringType()),
        T.StructField("rowsProduced", rows_type),
        T.StructField("startTime", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("user", T.StringType()),
    ])


# The six fields of a scan log line, in file order.
SCAN_LOG_FIELDS = ["md5", "timestamp", "scan_result", "verdict", "file_size", "file_type"]

# Profile table columns: two ids, then six timings in milliseconds.
PROFILE_IDS = ["query_id", "session_id"]
PROFILE_TIMINGS = [
    "query_submitted", "planning_finished", "ready_to_start_on_backends",
    "first_row_fetched", "clientfetchwaittimer", "rowmaterializationtimer",
]
