"""Relational databases over JDBC: parallel reads of a query, batched appends.

Reads split the query on a numeric column into ``num_partitions`` ranges,
one connection each; appends write in batches of ``batch_size`` rows per
statement batch, one connection per task.  A JDBC driver for the database
must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
               num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``query`` as a table, split on ``partition_column`` between ``lower`` and ``upper``."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("partitionColumn", partition_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                 properties: dict | None = None, max_connections: int | None = None) -> None:
    """Append ``df`` to ``table`` in statement batches; at most ``max_connections`` tasks write."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
