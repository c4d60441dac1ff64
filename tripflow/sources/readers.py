"""Reading trip tables: CSV as text, Parquet, and session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import is_folder, stored_bytes

# Columns of the completed-trip files, in file order.
TRIP_RECORD_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration",
]


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None, header: bool = True,
             multi_line: bool = False) -> DataFrame:
    """Reads CSV files with every column as text, without type inference.

    With ``columns`` the schema is declared (names in file order), so no pass
    over the data is spent on it; without, names come from the header line,
    or are ``_c0``, ``_c1`` ... when there is none. White space around values is
    kept; an empty field reads as NULL. Quoted values may hold line breaks only
    with ``multi_line``, which reads each file in one task; otherwise files are split.
    """
    reader = (
        spark.read.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet file or folder; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Reads a session view by name, as it is at call time."""
    return spark.table(name)


# Stored bytes per task when a single-file table is spread; small, because the
# per-row work after the scan (text parsing, cell kernels) costs far more than reading.
SPREAD_BYTES_PER_TASK = 768 * 1024
# Usual size of a Parquet row group. Larger files hold several, which tasks read side by side.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def spread(df: DataFrame, file_bytes: int) -> DataFrame:
    """``df``, read from one file of ``file_bytes``, spread round-robin over more tasks.

    A row group is read by one task however many tasks the scan has, so a file
    with a single one keeps all work after the scan in that task. The task
    count follows the size alone, so it is the same on every cluster.
    """
    target = -(-file_bytes // SPREAD_BYTES_PER_TASK)
    if target <= 1 or file_bytes > ROW_GROUP_BYTES:
        return df
    # The always-true test on the partition id is not deterministic, so the
    # optimizer keeps later filters (and the parsing they do) above it, on
    # the spread partitions, instead of moving them back into the one scan task.
    return df.repartition(target).where(F.spark_partition_id() >= 0)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads the table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A folder of files is read as it is: no shuffle, and filters reach its scan.
    A table in a single file is spread over more tasks.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    return table if is_folder(spark, path) else spread(table, stored_bytes(spark, path))
