"""Reading the project's Parquet tables and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    dynamic: bool = False,
) -> str:
    """Write ``df`` to ``path``; ``dynamic`` overwrites only the partitions present in ``df``."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with its groups of equal ``by`` dealt over all shuffle partitions, to write a folder or file for each.

    Such a write takes its time from the number of groups.  Without a number of
    partitions Spark goes by the bytes and gives small tables to a single task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (its lineage cut)."""
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    # Partition columns come back with inferred types; restore the written ones.
    return out.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])
