"""Looking up what held at a time, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.storage import work_root


def as_of(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, columns: Sequence[str]) -> DataFrame:
    """Add to each event the state of its key that began last, at or before the event.

    ``state`` is a struct of ``columns``, null if there was none yet. Events and
    states are put in order of key and time together, in ranges that may cut
    through a key, and each range carries the last state forward. What a range
    begins with comes from the ranges before it: one row per range.
    """
    spark = events.sparkSession
    work_root(spark)
    state = F.struct(*columns)
    both = states.select(F.col(key).alias("_key"), F.col(state_time).alias("_time"), state.alias("state"), F.lit(None).alias("event"))
    both = both.unionByName(events.select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(None).alias("state"), F.struct(*events.columns).alias("event"),
    ))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # events of one moment may be many: a hash lets them be cut apart, after the states of that moment
    order = ["_key", "_time", "_tie"]
    tie = F.when(F.col("event").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("event"), F.lit(1 << 30)))
    placed = both.withColumn("_tie", tie).repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", "_key").orderBy("_time", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    carried = placed.withColumn("_carried", F.last("state", ignorenulls=True).over(within))

    lasts = placed.where("state IS NOT NULL").groupBy("_range").agg(F.max_by(F.struct("_key", "state"), F.struct(*order)).alias("last"))
    firsts = placed.groupBy("_range").agg(F.min("_key").alias("_first_key"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = firsts.join(lasts, "_range", "left").select(
        "_range", "_first_key", F.last("last", ignorenulls=True).over(earlier).alias("before")
    ).where(F.col("before._key") == F.col("_first_key")).select("_range", F.col("_first_key").alias("_key"), F.col("before.state").alias("_before"))
    found = carried.where("event IS NOT NULL").join(F.broadcast(begun), ["_range", "_key"], "left")
    return found.select("event.*", F.coalesce("_carried", "_before").alias("state"))
