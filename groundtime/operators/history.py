"""Point-in-time aggregates, global or per key, over the events that precede each row's time.

A window partitioned by key would send all rows of a hot key, or of the whole table, to one task. Instead,
rows and events are range-partitioned together by key and time. Running totals are computed within each bucket
(``cell``: one key's rows in one partition), and only the bucket totals are carried across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from groundtime.operators.rows import drop_null_rows
from groundtime.session import checkpoint


def with_history(
    df: DataFrame,
    time: str,
    events_df: DataFrame,
    name: str,
    *,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a struct column ``name`` that aggregates the events for the row's ``key`` strictly before its ``time``.

    ``events_df`` has the key columns, ``time``, ``tiebreak`` and ``value``. The struct holds the event ``count``, the
    ``mean`` value, and ``last``: the time, tiebreak and value of the latest event, where the highest tiebreak wins.
    Null keys and times never match. With no matching events, the count is 0 and the other fields are null.
    """
    group = struct(lit(0).alias("_all"), *key).alias("group")
    queries_df = df.select(group, col(time).alias("time"), struct("*").alias("row"))
    valid_events_df = drop_null_rows(events_df, [*key, "time"]).select(
        group, "time", struct("time", "tiebreak", "value")
    )
    timeline_df = queries_df.unionByName(
        valid_events_df.toDF("group", "time", "event"), allowMissingColumns=True
    )

    # The hash lets range partitioning split rows that share a timestamp.
    order_by = ["time", isnotnull("event")]
    partitioned_df = timeline_df.repartitionByRange(
        "group", *order_by, xxhash64("row", "event")
    )
    bucketed_df = checkpoint(
        partitioned_df.withColumn(
            "cell", struct("group", spark_partition_id().alias("number"))
        )
    )

    aggs = {
        "count": F.count("event"),
        "sum": F.sum("event.value"),
        "last": F.max("event"),
    }
    running_window = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_window = (
        Window.partitionBy("cell.group")
        .orderBy("cell.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals_df = bucketed_df.groupBy("cell").agg(
        *(agg.alias(stat) for stat, agg in aggs.items())
    )
    merge_aggs = {"count": F.sum("count"), "sum": F.sum("sum"), "last": F.max("last")}
    prior_totals_df = bucket_totals_df.select(
        "cell",
        *(
            agg.over(prior_window).alias(f"{stat}_before")
            for stat, agg in merge_aggs.items()
        ),
    )

    running_df = bucketed_df.withColumns(
        {stat: agg.over(running_window) for stat, agg in aggs.items()}
    ).filter("row IS NOT NULL")
    count, total = (
        zeroifnull(stat) + zeroifnull(f"{stat}_before") for stat in ("count", "sum")
    )
    summary = (
        count.alias("count"),
        try_divide(total, count).alias("mean"),
        expr("greatest(last, last_before) last"),
    )
    return running_df.join(prior_totals_df, "cell", "left").select(
        "row.*", struct(*summary).alias(name)
    )
