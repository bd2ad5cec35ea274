"""Copy the operational source tables into cluster storage with declared schemas.

The operational database is read over JDBC in parallel ranges of a numeric column;
facts are written partitioned by their day so daily runs prune to the days they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SOURCE_SCHEMAS

# Fact tables and the column whose day partitions them in storage.
_DAY_SOURCE = {"deliveries": "scheduled_time", "tickets": "date_raised", "attendance": "attendance_date"}
INGESTED_TABLES = ("riders", "rider_profiles", "deliveries", "sellers", "chain_slas", "clusters",
                   "attendance", "tickets", "ticket_categories")


def read_jdbc_table(spark: SparkSession, url: str, table: str | None, name: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None, query: str | None = None) -> DataFrame:
    """Read operational table `table` (or the result of SQL `query`) over JDBC and cast
    it to the declared schema of `name`. With a partition column and bounds,
    `num_partitions` tasks read ranges of a table in parallel."""
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    schema = SOURCE_SCHEMAS[name]
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def write_table(df: DataFrame, name: str, target_dir: str) -> str:
    """Write one source table to `target_dir/name.parquet`; facts partitioned by day."""
    path = f"{target_dir.rstrip('/')}/{name}.parquet"
    schema = SOURCE_SCHEMAS[name]
    out = df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    if name in _DAY_SOURCE:
        out = out.withColumn("day", F.to_date(F.col(_DAY_SOURCE[name])))
        # A contiguous range of days and keys per task keeps the files per day few and lets
        # several tasks share a large day.
        out.repartitionByRange("day", schema.fieldNames()[0]).write.mode("errorifexists").partitionBy("day").parquet(path)
    else:
        out.write.mode("errorifexists").parquet(path)
    return path


def read_ingested(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """An ingested table with its declared columns (the day partition dropped)."""
    path = f"{target_dir.rstrip('/')}/{name}.parquet"
    return spark.read.parquet(path).select(*SOURCE_SCHEMAS[name].fieldNames())


def ingest(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write every table and return (table_name, rows, path) counted from the copies."""
    rows = []
    for name, df in tables.items():
        path = write_table(df, name, target_dir)
        rows.append(read_ingested(spark, target_dir, name).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
