"""Row numbers over a total order without funnelling a group into one task.

``row_number()`` over ``Window.partitionBy(day)`` sorts a whole trading day in
one task, and one without ``partitionBy`` sorts the whole table in one task.
Here the table is range-partitioned on the ordering keys (a hot day or user is
split over many tasks), each partition is numbered locally, and the numbers are
shifted by the row counts of the partitions before it.  Group-relative numbers
subtract the first global number of each group.

The ranged frame is checkpointed once so that the local numbers and the
partition counts come from the same materialised rows, even if an executor is
lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import require_checkpoint_dir

_PART_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's number in ``order`` within ``group``, from ``start``.

    ``order`` holds sort expressions (``F.col('x').asc_nulls_last()``).  The
    result is not sorted; the numbers carry the order.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    part = F.spark_partition_id().cast("bigint")
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - part * F.lit(_PART_SHIFT))
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to number in one task and broadcast.
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_offset") + F.col("_local")
    )
    if group:
        firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
        cond = [numbered[g].eqNullSafe(firsts[g]) for g in group]
        numbered = numbered.join(firsts, cond, "inner").select(
            numbered["*"], firsts["_first"]
        )
        value = F.col("_global") - F.col("_first") + F.lit(start)
    else:
        value = F.col("_global") + F.lit(start)
    return numbered.withColumn(name, value.cast("bigint")).drop(
        "_part", "_local", "_offset", "_global", "_first"
    )
