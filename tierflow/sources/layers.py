"""Parquet layers and versioned tables on any Hadoop file system.

A layer is a folder ``<root>/<layer>/<table>``. A versioned table keeps every
write in its own ``version=<n>`` folder; readers take the newest one that has
Spark's ``_SUCCESS`` marker, so a reader never sees a half-written version and
a job may read the current version while it writes the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Timestamps stored without a zone are read as session-zone timestamps, the
    type every layer uses (the session runs in UTC, so wall-clock values are
    unchanged).
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, root: str, layer: str, name: str,
                partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table ``name`` of ``layer`` by writing its next version.

    Earlier versions are left in place (nothing is deleted); readers of the
    layer take the newest complete version. Returns the new version's folder.
    """
    return write_version(df, layer_path(root, layer, name), partition_by)


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The current version of a layer table (None when it was never written)."""
    return read_current(spark, layer_path(root, layer, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, but for hidden ones."""
    fs, p = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(name for name in names if name[0] not in "._")


def list_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Complete versions of a versioned table, oldest first."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    jvm = spark._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a versioned table; returns its folder."""
    spark = df.sparkSession
    versions = list_versions(spark, table_path)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_path.rstrip('/')}/version={nxt:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The newest complete version, or None when the table has none yet.

    With ``schema`` an empty frame of that schema is returned instead of None.
    """
    versions = list_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={versions[-1]:06d}")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared root and read it back.

    This cuts the lineage of a plan that is used several times (so Spark does
    not recompute or re-plan it per use) and lets a lost executor's work be
    re-read instead of recomputed.
    """
    from tierflow.session import run_folder

    path = run_folder(df.sparkSession, f"stages/{label}") + "/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
