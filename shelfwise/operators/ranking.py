"""Ranks within groups that may be very large.

A window partitioned by a group sends the whole group to one task; with a
hot group (one genre holding a third of all games) that task sorts a third
of the data alone.  The functions here range-partition the rows instead, rank
them within each partition, and add what the partitions before hold, a table
of at most partitions x groups rows.  Rows are first counted by value, so a
value that most rows share is one row there.

The range-partitioned rows are checkpointed, so both uses see the same
partition assignment even if a task is retried.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def _ranged(df: DataFrame, partitions: int | None, *order: Column | str) -> DataFrame:
    """``df`` in ``order`` over its partitions, their number as ``_part``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def value_ranks(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """The distinct values of each group with ``_smaller`` (rows with a smaller value) and ``_group_size``."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _ranged(counts, partitions, group, value)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("_n").over(before.partitionBy("_part", group).orderBy(value)), F.lit(0))
    sizes = ranged.groupBy("_part", group).agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_part",
        group,
        F.coalesce(F.sum("_rows").over(before.partitionBy(group).orderBy("_part")), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("_group_size"),
    )
    return ranged.withColumn("_local", local).join(offsets, ["_part", group]).select(
        group, value, (F.col("_local") + F.col("_offset")).alias("_smaller"), "_group_size"
    )


def smaller_counts(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_smaller`` (rows of the group with a strictly smaller value) and ``_group_size``."""
    return df.join(value_ranks(df, group, value, partitions), [group, value])


def positions(df: DataFrame, *order: Column, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_position``, each row's place (from 0) in ``order``, which must not repeat."""
    keys = {f"_order_{k}": column for k, column in enumerate(order)}
    ranged = _ranged(df.withColumns(keys), partitions, *keys)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so a window over all of them is small.
    offset = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    placed = ranged.withColumn("_local", local).join(sizes.select("_part", offset.alias("_offset")), "_part")
    return placed.withColumn("_position", F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset", *keys)


def running_totals(df: DataFrame, group: str, order: str, cols, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_total_<c>``: the sum of ``c`` over the row and all before it within ``group`` by ``order``.

    Rows are range-partitioned on (group, order); each partition adds what the
    group's earlier partitions hold.  ``order`` must not repeat within a group.
    """
    cols = list(cols)
    ranged = _ranged(df, partitions, group, order)
    sums = ranged.groupBy("_part", group).agg(*[F.sum(c).alias(f"_sum_{c}") for c in cols])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", group, *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in cols])
    local = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumns({f"_local_{c}": F.sum(c).over(local) for c in cols}).join(offsets, ["_part", group])
    totals = {f"_total_{c}": F.col(f"_local_{c}") + F.col(f"_before_{c}") for c in cols}
    return placed.withColumns(totals).select(*df.columns, *totals)


def exact_medians(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Each group's exact median of the non-null ``value``: ``group`` and ``median``, the mean of the two middle values if there are two."""
    ranks = value_ranks(df.where(F.col(value).isNotNull()).select(group, value), group, value, partitions)
    middle = [F.max(F.when(F.col("_smaller") <= k, F.col(value))) for k in (F.floor((F.col("_group_size") - 1) / 2), F.floor(F.col("_group_size") / 2))]
    return ranks.groupBy(group).agg(((middle[0] + middle[1]) / 2).alias("median"))


def previous_in_group(df: DataFrame, group: str, order: str, cols, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_has_prev`` and ``_prev_<c>``: the previous row's values within ``group`` by ``order``.

    Rows are range-partitioned on (group, order), so a hot group spans
    several partitions in order.  ``lag`` runs within each (partition,
    group); the first row of a partition takes its predecessor from the
    last row of the nearest earlier non-empty partition, when that row is
    of the same group.  Those last rows form a table with one row per
    partition, so broadcasting it is bounded by the partition count, not
    by the data.  ``order`` must not repeat within a group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", group).orderBy(order)
    with_local = ranged.withColumns(
        {"_local_n": F.row_number().over(local), **{f"_lag_{c}": F.lag(c).over(local) for c in cols}}
    )
    last_rows = ranged.groupBy("_part").agg(
        F.max(F.struct(F.col(group).alias("g"), F.col(order).alias("o"), *[F.col(c) for c in cols])).alias("_last")
    )
    # One row per non-empty partition: a window over it is bounded by the partition count.
    carry = last_rows.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    joined = with_local.join(F.broadcast(carry), "_part", "left")
    carried = (F.col("_local_n") == 1) & F.coalesce(F.col("_carry.g") == F.col(group), F.lit(False))
    out = joined.withColumn("_has_prev", (F.col("_local_n") > 1) | carried)
    out = out.withColumns(
        {f"_prev_{c}": F.when(F.col("_local_n") > 1, F.col(f"_lag_{c}")).when(carried, F.col(f"_carry.{c}")) for c in cols}
    )
    return out.drop("_part", "_local_n", "_carry", *[f"_lag_{c}" for c in cols])
