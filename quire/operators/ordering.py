"""Order-dependent operators: exact-copy removal, keep-first deduplication and sequence numbers.

Row order is data here: every operator takes the columns that define arrival order, so reruns,
retries and repartitioning give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import shared_dir

_MID = "_seq_mid"
_PID = "_seq_pid"
_LOCAL = "_seq_local"
_LOW_BITS = (1 << 33) - 1


def drop_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Keep one row per identity, for tables whose rows equal in ``identity`` are exact copies.

    Because copies are equal in every column, a plain ``distinct`` (a hash aggregate on the
    whole row) removes them; ``dropDuplicates(identity)`` would need a sort-based aggregate to
    carry the other columns.
    """
    del identity
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row (by ``order_by``, ascending) of each key; NULL keys form one group.

    A hash aggregate with ``min_by`` instead of a window: partial aggregation runs before the
    shuffle, so a key holding a large share of the rows never lands whole in one sort.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    agg = df.groupBy(*keys).agg(F.min_by(row, order).alias("_first"))
    return agg.select(*[F.col("_first")[c].alias(c) for c in cols])


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row (by ``order_by``) of each key; NULL keys form one group."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    agg = df.groupBy(*keys).agg(F.max_by(row, order).alias("_last"))
    return agg.select(*[F.col("_last")[c].alias(c) for c in cols])


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def sequence_numbers(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (),
                     out: str = "id", start: int = 1) -> DataFrame:
    """Number rows 1, 2, ... (from ``start``) within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be unique within a group (add a tie-breaker). No window sorts a whole
    group: rows are range-partitioned on (group, order), numbered inside each range by their
    position, and each range gets the count of the rows before it as an offset. The ranged
    table is checkpointed once, so positions stay stable if a task is retried or an executor
    lost. The offsets table has at most one row per (range, group) pair.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sort = [F.col(c).asc_nulls_last() for c in partition_by] + [_as_sort(c) for c in order_by]
    ranged = (df.repartitionByRange(*sort)
              .sortWithinPartitions(*sort)
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = ranged.withColumn(_PID, F.shiftright(F.col(_MID), 33)).withColumn(
        _LOCAL, F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)))
    keys = [f"_seq_key{i}" for i in range(len(partition_by))]
    stats = ranged.groupBy(_PID, *[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first_local"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .drop("_n").withColumnRenamed(_PID, "_seq_pid_s"))
    if not partition_by:
        stats = F.broadcast(stats)  # one row per range, so the numbered rows need no second shuffle
    cond = [F.col(_PID) == F.col("_seq_pid_s")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    joined = ranged.join(stats, cond, "inner")
    seq = F.lit(start) + F.col("_offset") + F.col(_LOCAL) - F.col("_first_local")
    return joined.select(*[F.col(c) for c in df.columns], seq.cast("bigint").alias(out))


def previous_value(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str,
                   out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row (by ``order_by``) in the same ``partition_by``
    group, like ``lag`` over a window, without sorting any group in one task.

    Rows are range-partitioned on (group, order) and checkpointed; each range computes the lag
    locally, and the first row of a group inside a range takes the last value the same group
    had in the ranges before it (a table with one row per range and group).
    """
    spark = df.sparkSession
    shared_dir(spark)
    sort = [F.col(c).asc_nulls_last() for c in partition_by] + [F.col(c).asc() for c in order_by]
    ranged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy(_PID, *partition_by).orderBy(*order_by)
    with_local = ranged.withColumn("_local_prev", F.lag(value).over(local)).withColumn(
        "_first_in_range", F.row_number().over(local) == 1)
    keys = [f"_pv_key{i}" for i in range(len(partition_by))]
    last = ranged.groupBy(_PID, *[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        F.max_by(value, F.struct(*order_by)).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_PID))).drop(
        "_last").withColumnRenamed(_PID, "_pv_pid")
    cond = [F.col(_PID) == F.col("_pv_pid")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    joined = with_local.join(carried, cond, "left")
    prev = F.when(F.col("_first_in_range"), F.col("_carried")).otherwise(F.col("_local_prev"))
    return joined.select(*[F.col(c) for c in df.columns], prev.alias(out))


def running(aggregate, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, out: str,
            own: bool = True) -> DataFrame:
    """Add ``out`` = ``aggregate`` (F.max or F.min) of ``value`` over the rows so far in the same group.

    ``own`` says whether a row itself counts. Like a running window, but no group is sorted in one
    task: each range of rows aggregates for itself, and takes over what the ranges before it found.
    """
    shared_dir(df.sparkSession)
    sort = [F.col(c).asc_nulls_last() for c in partition_by] + [F.col(c).asc() for c in order_by]
    ranged = df.repartitionByRange(*sort).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(_PID, *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0 if own else -1)
    keys = [f"_run_key{i}" for i in range(len(partition_by))]
    ranges = ranged.groupBy(F.col(_PID).alias("_run_pid"), *[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        aggregate(value).alias("_found"))
    before = Window.partitionBy(*keys).orderBy("_run_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("_carried", aggregate("_found").over(before)).where("_carried is not null").drop("_found")
    cond = [F.col(_PID) == F.col("_run_pid")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    both = F.array(F.col("_local"), F.col("_carried"))
    joined = ranged.withColumn("_local", aggregate(value).over(local)).join(carried, cond, "left")
    return joined.select(*df.columns, (F.array_max(both) if aggregate is F.max else F.array_min(both)).alias(out))
