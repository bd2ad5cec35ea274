"""Readers of the source tables, with declared schemas.

The rating reads nine operational tables plus the stored ratings table. In cluster
storage each is a Parquet data set named after the table under one folder;
`load_sources` reads them lazily, so filters and column pruning reach the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    riders: DataFrame
    rider_profiles: DataFrame
    deliveries: DataFrame
    sellers: DataFrame
    chain_slas: DataFrame
    clusters: DataFrame
    attendance: DataFrame
    tickets: DataFrame
    ticket_categories: DataFrame
    rating_state: DataFrame

    def replace(self, **changes: DataFrame) -> "Sources":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Sources(**values)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(**{f.name: read_table(spark, base_dir, f.name) for f in fields(Sources)})


def load_catalog_sources(spark: SparkSession, database: str) -> Sources:
    """The same sources from catalog tables `database.<name>`, cast to the declared schemas."""
    def table(name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        df = spark.table(f"{database}.{name}")
        return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields))
    return Sources(**{f.name: table(f.name) for f in fields(Sources)})
