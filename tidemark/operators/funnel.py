"""How far users get through a sequence of steps within a time limit.

A user completes step k with a chain of events that has the first k types in
order, at strictly rising times, within the limit. For an event of step k only
the chain that began last matters: it is the fastest one, and if it is too slow
so is every other. So each step takes one running maximum of the times at
which chains up to the step before began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

DAY = 86_400_000_000


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    seconds = (F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def funnel(events: DataFrame, steps: tuple[str, ...] = ("view", "click", "purchase"), limit: int = DAY) -> DataFrame:
    """(user_id, steps, fastest_us) of every user in ``events`` (user_id, ts,
    event_type) with the first step: the steps completed within ``limit``
    microseconds, and the shortest time for all of them, else null.

    Events with a null in one of these columns play no part.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    work_dir(events.sparkSession)
    c = F.col
    used = events.where(c("ts").isNotNull() & c("user_id").isNotNull() & c("event_type").isin(*steps))
    # One row for each user and time: events at the same time never follow each other.
    d = used.groupBy("user_id", micros(c("ts").cast("timestamp_ntz")).alias("at")).agg(
        *(F.max(c("event_type") == s).alias(f"is_{i}") for i, s in enumerate(steps)))
    d = d.withColumn("began_0", F.when(c("is_0"), c("at"))).checkpoint()
    buckets = plan_buckets(d, "at")
    for i in range(1, len(steps)):
        d = running_aggregates(d, {"before": ("max", f"began_{i - 1}")}, ["at"], buckets, partition_by=("user_id",), exclusive=True)
        d = d.withColumn(f"began_{i}", F.when(c(f"is_{i}"), c("before"))).drop("before")
    took = lambda i: c("at") - c(f"began_{i}")
    reached = F.greatest(*(F.when(took(i) <= limit, i + 1) for i in range(len(steps))), F.lit(0))
    last = len(steps) - 1
    users = d.groupBy("user_id").agg(F.max(reached).alias("steps"), F.min(F.when(took(last) <= limit, took(last))).alias("fastest_us"))
    return users.where("steps > 0")
