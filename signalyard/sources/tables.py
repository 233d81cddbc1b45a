"""Reading the stored tables: topic snapshots in the message envelope, decoded
feeds and static lookup tables, one parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.session import fresh_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that later steps
    neither compute it again nor depend on the executors that did."""
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
