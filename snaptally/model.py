"""Key columns and shared constants of the data model.

Every key starts with ``server``, because cloned databases share a ``dbid`` and must stay separate.
"""

INSTANCE_KEY = ["server", "dbid", "instance_number"]
RUN_KEY = [*INSTANCE_KEY, "startup_time"]
SNAPSHOT_KEY = [*INSTANCE_KEY, "snap_id"]
STATEMENT_KEY = ["server", "sql_id"]
PLAN_KEY = ["server", "plan_hash_value"]

# Keys for a cursor (a cached copy of a statement in an instance) and its sample in one snapshot.
CURSOR_KEY = ["sql_id", "old_hash_value", "address"]
CURSOR_SAMPLE_KEY = [*SNAPSHOT_KEY, *CURSOR_KEY]

# Cumulative counters that a database keeps per cursor. Those ending in _time are in microseconds.
STATEMENT_COUNTERS = [
    "executions",
    "sorts",
    "fetches",
    "px_servers_executions",
    "end_of_fetch_count",
    "loads",
    "invalidations",
    "parse_calls",
    "disk_reads",
    "direct_writes",
    "buffer_gets",
    "plsql_exec_time",
    "java_exec_time",
    "rows_processed",
    "cpu_time",
    "elapsed_time",
]

# The two system statistics that measure time, in centiseconds, and their chart labels.
CPU_STATISTIC = "CPU used by this session"
DB_TIME_STATISTIC = "DB time"
CPU_LABEL = "CPU"
RESIDUAL_LABEL = "Other DB time"

# The wait class of idle sessions.
IDLE_CLASS = "Idle"

# The plan operation for a full table scan.
FULL_SCAN = "FULL SCAN"

# Placeholder for a missing command, module, version or platform.
UNKNOWN = "unknown"
