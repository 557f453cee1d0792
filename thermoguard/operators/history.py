"""What happened over time: latest versions of readings, anomaly episodes, routing delays.

None of these gathers a whole id, room or route in one task. Rows are folded before
each shuffle, and where an order matters it is taken inside short stretches of time
or of values, whose totals are then summed up in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in", "received_at"]
PERCENTILES = [50, 95, 99]
# Delays are first counted in stretches of 2**20 microseconds, about a second.
STRETCH_BITS = 20


def latest_readings(readings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The latest version of each id, with ``n_rows``, the number of its rows.

    Of versions that arrived together the greatest temp wins (null is lowest, then
    NaN), then the greatest out_in, room_id and noted_date. ``current`` is an earlier
    result; merging further readings into it gives what one run over all would give.
    """
    rows = readings.select(*READING_COLUMNS, F.lit(1).cast("long").alias("n_rows"))
    if current is not None:
        rows = rows.unionByName(current.select(*rows.columns))
    kind = F.when(F.col("temp").isNull(), 0).when(F.isnan("temp"), 1).otherwise(2)
    version = F.struct("received_at", kind.alias("kind"), "temp", "out_in", "room_id", "noted_date")
    latest = rows.groupBy("id").agg(F.max(version).alias("v"), F.sum("n_rows").alias("n_rows"))
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in READING_COLUMNS[1:]], "n_rows")


def room_moments(labeled: DataFrame) -> DataFrame:
    """Rows of a room that arrived at the same time, as one moment.

    ``n`` counts its anomalous rows and ``low`` and ``high`` are their extremes; a moment
    without any is ``normal``. Rows without a room are left out.
    """
    anomalous = F.col("label") == 0
    return (
        labeled.where(F.col("room_id").isNotNull())
        .groupBy("room_id", "received_at")
        .agg(
            F.count(F.when(anomalous, 1)).alias("n"),
            F.min(F.when(anomalous, F.col("temp"))).alias("low"),
            F.max(F.when(anomalous, F.col("temp"))).alias("high"),
        )
        .withColumn("day", F.to_date("received_at"))
        .withColumn("normal", (F.col("n") == 0).cast("long"))
    )


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy("room_id", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_anomalies").alias("n_anomalies"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def anomaly_episodes(moments: DataFrame, saved: Callable[[DataFrame], DataFrame] = lambda runs: runs) -> DataFrame:
    """Each unbroken run of anomalous ``room_moments`` of a room, with its extremes.

    Runs are first found within each day, numbered by the normal moments before them.
    Those between two normal moments of a day are whole episodes. Only a day's first and
    last run can go on in other days and are joined. Moments without a time are left out.
    ``saved`` may store the runs, which are read twice.
    """
    day = Window.partitionBy("room_id", "day")
    anomalous = F.when(F.col("n") > 0, F.col("received_at"))
    numbered = (
        moments.where(F.col("received_at").isNotNull())
        .withColumn("number", F.sum("normal").over(day.orderBy("received_at")))
        .withColumn("last", F.sum("normal").over(day))
        .select("room_id", "day", "number", "last", anomalous.alias("started_at"), anomalous.alias("ended_at"), F.col("n").alias("n_anomalies"), F.col("low").alias("min_temp"), F.col("high").alias("max_temp"))
    )
    # A day's last run stays even without anomalies: its number counts the day's normal moments.
    runs = saved(_joined(numbered, "day", "number", "last").where("n_anomalies > 0 OR number = last"))
    inside = (F.col("number") > 0) & (F.col("number") < F.col("last"))
    normal_before = F.sum("number").over(Window.partitionBy("room_id").orderBy("day", "number"))
    across = _joined(runs.where(~inside).withColumn("episode", normal_before).where("n_anomalies > 0"), "episode")
    return runs.where(inside).drop("day", "number", "last").unionByName(across.drop("episode"))


def routing_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """(route, delay_us, n): how many routed copies were committed so long after sending.

    Copies of unknown messages are left out; delays are negative where clocks disagree.
    """
    # Casting an interval to seconds keeps its microseconds, whatever the time zone.
    seconds = (F.col("committed_at") - F.col("sent_at")).cast("interval second").cast("decimal(20,6)")
    copies = commits.select(F.col("topic").alias("route"), "source_offset", "committed_at").join(
        messages.select(F.col("msg_offset").alias("source_offset"), "sent_at"), "source_offset"
    )
    return copies.groupBy("route", (seconds * 1_000_000).cast("long").alias("delay_us")).agg(F.count("*").alias("n"))


def delay_percentiles(delays: DataFrame, percentiles: list[int] | None = None) -> DataFrame:
    """Exact percentiles per route of ``delays`` (route, delay_us, n), without interpolation.

    For each percentile, the stretch of delays that holds it is found from the counts of
    all stretches; only the delays inside that one are put in order.
    """
    percentiles = percentiles or PERCENTILES
    delays = delays.withColumn("stretch", F.shiftright("delay_us", STRETCH_BITS))
    route = Window.partitionBy("route")

    def reached(upto: str):
        return F.col(upto) * 100 >= F.col("percent") * F.col("total")

    stretches = (
        delays.groupBy("route", "stretch")
        .agg(F.sum("n").alias("inside"))
        .withColumn("upto", F.sum("inside").over(route.orderBy("stretch")))
        .withColumn("total", F.sum("inside").over(route))
        .withColumn("before", F.col("upto") - F.col("inside"))
        .withColumn("percent", F.explode(F.array(*map(F.lit, percentiles))))
        .where(reached("upto") & ~reached("before"))
        .select("route", "stretch", "percent", "total", "before")
    )
    ordered = Window.partitionBy("route", "percent").orderBy("delay_us")
    found = (
        delays.join(stretches, ["route", "stretch"])
        .withColumn("upto", F.col("before") + F.sum("n").over(ordered))
        .where(reached("upto"))
    )
    return found.groupBy("route").agg(
        F.max("total").alias("n"),
        *[F.min(F.when(F.col("percent") == p, F.col("delay_us"))).alias(f"p{p}_us") for p in percentiles],
    )


def commit_problems(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """(msg_offset, problem, n_copies): ``messages`` (msg_offset, sound) that were lost or repeated.

    A message is lost if it is sound and has no copy, and repeated if it has several.
    """
    copies = commits.where(F.col("source_offset").isNotNull()).groupBy(F.col("source_offset").alias("msg_offset")).agg(F.count("*").alias("n_copies"))
    counted = messages.join(copies, "msg_offset", "left").withColumn("n_copies", F.coalesce("n_copies", F.lit(0)).cast("long"))
    problem = F.when((F.col("n_copies") == 0) & F.col("sound"), "lost").when(F.col("n_copies") > 1, "repeated")
    return counted.select("msg_offset", problem.alias("problem"), "n_copies").where("problem IS NOT NULL")


# Reference SQL (DuckDB) over views named after the tables.
LATEST_READINGS_SQL = """
SELECT id, room_id, noted_date, temp, out_in, received_at, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_rows,
             row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                 CASE WHEN temp IS NULL THEN 0 WHEN isnan(temp) THEN 1 ELSE 2 END DESC, temp DESC,
                 out_in DESC NULLS LAST, room_id DESC NULLS LAST, noted_date DESC NULLS LAST) AS place
      FROM raw_readings)
WHERE place = 1
"""

ANOMALY_EPISODES_SQL = """
WITH moments AS (
    SELECT room_id, received_at, count(*) FILTER (label = 0) AS n,
           min(temp) FILTER (label = 0) AS low, max(temp) FILTER (label = 0) AS high
    FROM labeled_readings WHERE room_id IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY room_id ORDER BY received_at) AS episode FROM moments
)
SELECT room_id, min(received_at) AS started_at, max(received_at) AS ended_at, sum(n)::BIGINT AS n_anomalies,
       min(low) AS min_temp, max(high) AS max_temp
FROM numbered WHERE n > 0 GROUP BY room_id, episode
"""

ROUTER_LATENCY_SQL = """
WITH delays AS (
    SELECT c.topic AS route, epoch_us(c.committed_at) - epoch_us(m.sent_at) AS d
    FROM router_commits c JOIN topic_messages m ON c.source_offset = m.msg_offset
)
SELECT route, count(*) AS n, quantile_disc(d, 0.50) AS p50_us, quantile_disc(d, 0.95) AS p95_us,
       quantile_disc(d, 0.99) AS p99_us
FROM delays GROUP BY route
"""

SILENT_ROOMS_SQL = """
WITH seen AS (
    SELECT room_id, received_at AS last_seen,
           lead(received_at) OVER (PARTITION BY room_id ORDER BY received_at) AS seen_again
    FROM (SELECT DISTINCT room_id, received_at FROM raw_readings WHERE room_id IS NOT NULL)
)
SELECT * FROM seen
WHERE coalesce(seen_again, (SELECT max(received_at) FROM raw_readings)) >= last_seen + INTERVAL 3 DAY
"""

ROOM_BASELINE_SQL = """
WITH used AS (SELECT * FROM raw_readings WHERE room_id IS NOT NULL AND isfinite(temp)),
based AS (
    SELECT *, count(*) OVER w AS n_baseline, avg(temp) OVER w AS m, stddev_pop(temp) OVER w AS d,
           min(temp) OVER w = max(temp) OVER w AS even
    FROM used
    WINDOW w AS (PARTITION BY room_id ORDER BY received_at
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
),
z AS (SELECT *, (temp - m) / CASE WHEN even OR d = 0 THEN 1 ELSE d END AS z FROM based)
SELECT id, room_id, received_at, temp, n_baseline, z,
       CASE WHEN z IS NULL THEN NULL WHEN z < -1e-6 OR z > 2 + 1e-6 THEN 0 ELSE 1 END::INTEGER AS label
FROM z
"""
