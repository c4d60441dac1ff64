"""Session settings the jobs rely on, and where jobs keep their output."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Trip times are UTC wall-clock text; read and write them in UTC.

    Typing a row takes long generated methods. The JVM only interprets those
    above 8000 bytes, so Spark is told to generate shorter ones instead.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, checkpoints and stream progress there, so
    every executor can reach them and they outlive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # the context appends a per-application folder; keep the shared parent
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
        "(for example with SparkContext.setCheckpointDir)"
    )


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder of job ``name`` run on the tables of ``tables_dir``.

    Runs on different table sets get different folders; reruns on the same
    tables reuse (and replace) the same ones.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tripflow/{tag}/{name}"


def run_dir(spark: SparkSession) -> str:
    """Folder of this application's intermediate tables; it may be dropped once the application has ended."""
    return f"{shared_dir(spark)}/tripflow/runs/{spark.sparkContext.applicationId}"


def _file_system(spark: SparkSession, path: str):
    """The file system that ``path`` names (local, HDFS, object store) and the path in its terms."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, jpath = _file_system(spark, path)
    return fs.getContentSummary(jpath).getLength()


def create_file(spark: SparkSession, path: str) -> None:
    """Creates an empty file."""
    fs, jpath = _file_system(spark, path)
    fs.create(jpath).close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, jpath = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []
