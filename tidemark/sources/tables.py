"""Fixed schemas of the change log and control tables, and their readers.

Every reader passes its schema explicitly, so no file is opened to infer one
and a stray file with other columns fails fast instead of widening the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANGES = T.StructType(
    [
        T.StructField("cluster", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("log_file_idx", T.IntegerType()),
        T.StructField("log_pos", T.LongType()),
        T.StructField("gtid_uuid", T.StringType()),
        T.StructField("gtid_seq", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("log_ts", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

ROWS = T.StructType(
    [
        T.StructField("cluster", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

LISTING = T.StructType([T.StructField("line", T.StringType())])

TEXT_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("text", T.StringType())])

COMMIT_LOG = T.StructType(
    [
        T.StructField("comp_node_id", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("next_txn_cmd", T.StringType()),
        T.StructField("prepare_ts", T.TimestampNTZType()),
        T.StructField("cluster", T.StringType()),
    ]
)

DDL_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("objname", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("search_path", T.StringType()),
        T.StructField("optype", T.StringType()),
        T.StructField("objtype", T.StringType()),
        T.StructField("when_logged", T.TimestampNTZType()),
        T.StructField("sql_src", T.StringType()),
        T.StructField("sql_storage_node", T.StringType()),
        T.StructField("target_shard_id", T.IntegerType()),
        T.StructField("initiator", T.IntegerType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("cluster", T.StringType()),
    ]
)

COMPUTE_NODES = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("db_cluster_id", T.IntegerType()),
        T.StructField("cluster_name", T.StringType()),
        T.StructField("hostaddr", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("node_state", T.StringType()),
    ]
)

NODE_DATABASES = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("datname", T.StringType()),
        T.StructField("datistemplate", T.BooleanType()),
        T.StructField("dat_oid", T.LongType()),
    ]
)

RELATIONS = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("db", T.StringType()),
        T.StructField("nspname", T.StringType()),
        T.StructField("relnamespace", T.LongType()),
        T.StructField("relname", T.StringType()),
        T.StructField("relshardid", T.IntegerType()),
    ]
)

MOVE_JOB_LOG = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("src_shard_id", T.IntegerType()),
        T.StructField("dst_shard_id", T.IntegerType()),
        T.StructField("table_list", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("snapshot_binlog_file_idx", T.StringType()),
        T.StructField("snapshot_binlog_file_offset", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

REPLICA_SAMPLES = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("sample_ts", T.TimestampNTZType()),
        T.StructField("slave_io_running", T.StringType()),
        T.StructField("slave_sql_running", T.StringType()),
        T.StructField("slave_sql_running_state", T.StringType()),
        T.StructField("seconds_behind_master", T.LongType()),
        T.StructField("last_sql_errno", T.IntegerType()),
        T.StructField("last_sql_error", T.StringType()),
        T.StructField("executed_gtid_set", T.StringType()),
    ]
)

MDL_LOCKS = T.StructType(
    [
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("sample_ts", T.TimestampNTZType()),
        T.StructField("owner_thread_id", T.LongType()),
        T.StructField("processlist_id", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("object_schema", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("lock_type", T.StringType()),
        T.StructField("lock_duration", T.StringType()),
        T.StructField("lock_status", T.StringType()),
    ]
)

SNAPSHOT_ROWS = T.StructType([T.StructField("path", T.StringType()), *ROWS.fields])

SCHEMA_DUMPS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("objtype", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("objname", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("ddl_id", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "snapshot_rows": SNAPSHOT_ROWS,
    "schema_dumps": SCHEMA_DUMPS,
    "row_changes": CHANGES,
    "base_rows": ROWS,
    "archive_listing": LISTING,
    "position_files": TEXT_FILES,
    "commit_decisions": COMMIT_LOG,
    "ddl_ops": DDL_LOG,
    "compute_nodes": COMPUTE_NODES,
    "node_databases": NODE_DATABASES,
    "relations": RELATIONS,
    "move_job_log": MOVE_JOB_LOG,
    "replica_samples": REPLICA_SAMPLES,
    "mdl_locks": MDL_LOCKS,
}


#: Most input of one streaming batch, so that a backlog is worked off in steps that can be repeated.
BATCH_BYTES = 64 << 30


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: a Parquet file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Read one of the known tables as a stream of Parquet files.

    The file source watches a folder or glob. The path is given as a glob whose
    last character is a one-letter class, so it names the same table whether it
    is one file or a folder of files.
    """
    path = table_path(root, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(glob)
