"""Shuffle partition sizing and broadcast checks based on input file size."""

from pyspark.sql import DataFrame

from closebook.sources.folders import estimate_total_size

# Roughly 200,000 budget lines stored as Parquet.
BYTES_PER_TASK = 4 << 20


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition per few megabytes of input files. Does not trigger a Spark job.

    Use this before an aggregation with nearly as many groups as rows. By default, Spark would build a hash table for
    each whole input split, which reduces nothing, and then one for each of a fixed number of shuffle partitions.
    Aggregations and windows over a superset of ``keys`` need no further shuffle.
    """
    spark = rows.sparkSession
    input_bytes = estimate_total_size(spark, rows.inputFiles())
    if not input_bytes:
        return rows.repartition(*keys)
    return rows.repartition(
        max(input_bytes // BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism),
        *keys
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` fit the session's broadcast threshold. Does not trigger a Spark job."""
    spark = rows.sparkSession
    return (
        0
        < estimate_total_size(spark, rows.inputFiles())
        <= spark._jconf.autoBroadcastJoinThreshold()
    )
