"""Size checks that do not scan any data.

They use the optimizer's estimate, which is based on the compressed sizes of the input files. It ignores reductions
from filters and aggregations and assumes the worst case for joins, but does not account for exploded rows.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.scratch import materialize

_BYTES_PER_HASHED_ROW = 72


def estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether the table fits ``times`` into the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) * times <= broadcast_limit(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether an average shuffle partition is below the broadcast threshold, and so fits in task memory."""
    spark = df.sparkSession
    return estimated_bytes(df) < broadcast_limit(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def row_bytes(df: DataFrame) -> int:
    """Return Spark's default row size in bytes for the DataFrame's schema."""
    return df._jdf.schema().defaultSize()


def estimate_hash_table_bytes(df: DataFrame, num_rows: int) -> int:
    """Estimate the size of a join hash table holding ``num_rows`` rows, assuming strings are as short as ids."""
    return num_rows * (row_bytes(df) + _BYTES_PER_HASHED_ROW)


def min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes in bytes, since both must hold a broadcast."""
    sc = spark.sparkContext
    driver_heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if sc._jsc.isLocal()
        else min(driver_heap, sc._jsc.sc().executorMemory() << 20)
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_tasks(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to about ``size_per_task`` of ``total_size``."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough that recomputing it is cheaper."""
    return df if fits_broadcast(df) else materialize(df, label)
