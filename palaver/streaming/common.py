"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaver.sources.tables import SCHEMAS

BUCKETS = 64


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one chat table, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, table: str) -> str:
    """A glob naming the table's file(s) in a folder, usable as a file-stream source."""
    return f"{root.rstrip('/')}/{{{table}.parquet}}"


def with_bucket(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the int ``bucket`` partition column appended."""
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])


def key_bucket(key, buckets: int = BUCKETS) -> F.Column:
    """Hash bucket of a key; stores are partitioned by it."""
    return F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def overwrite_buckets(df: DataFrame, path: str, touched: list[int] | None = None, column: str = "bucket") -> None:
    """Replace the partitions present in ``df``, and empty those of ``touched`` that have no rows now."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))
    if touched:
        filled = {r[0] for r in df.select(column).distinct().collect()}
        for bucket in sorted(set(touched) - filled):
            if path_exists(df.sparkSession, f"{path}/{column}={bucket}"):
                df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={bucket}")


def read_buckets(spark: SparkSession, path: str, buckets: list[int], schema=None, column: str = "bucket"):
    """Rows of the given bucket partitions of a store (None when the store is empty)."""
    if not buckets or not path_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    df = df.withColumn(column, F.col(column).cast("int"))
    return df.filter(F.col(column).isin(buckets))


def run(query, available_now: bool = True):
    """Wait for a started query; with available-now triggers it stops by itself."""
    if available_now:
        query.awaitTermination()
    return query
