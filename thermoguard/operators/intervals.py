"""Stretches of time with and without events: incidents and silences.

Events are first folded into slots as long as the wanted gap. Inside a slot no two events
are that far apart, so its first and last event and their number are enough, and however
many events a room has, only its slots are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INCIDENT = ["room_id", "started_at", "ended_at", "n"]


def micros(at: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    since = at - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Casting an interval to seconds keeps its microseconds.
    return (since.cast("interval day to second").cast("interval second").cast("decimal(24,6)") * 1_000_000).cast("long")


def folded(events: DataFrame, at: str, gap_us: int) -> DataFrame:
    """Slots of ``events`` (room_id, ``at``) with their first and last event and their number."""
    slot = F.floor(micros(F.col(at)) / F.lit(gap_us))
    return (
        events.groupBy("room_id", slot.alias("slot"))
        .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count("*").alias("n"))
        .select(*INCIDENT)
    )


def joined(parts: DataFrame, gap_us: int) -> DataFrame:
    """Parts of incidents (room_id, started_at, ended_at, n) joined wherever the gap is shorter."""
    by_room = Window.partitionBy("room_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(micros(F.col("started_at")) - micros(before) >= gap_us, F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("incident", F.sum("begins").over(by_room))
    return (
        numbered.groupBy("room_id", "incident")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"))
        .select(*INCIDENT)
    )


def silences(readings: DataFrame, gap_us: int) -> DataFrame:
    """(room_id, last_seen, seen_again): where a room sent nothing for ``gap_us`` or longer.

    A silence that still lasts at the latest reading of any room has no ``seen_again``.
    Readings without a room only tell how far time has come.
    """
    now = readings.agg(F.max("received_at")).first()[0]
    slots = folded(readings.where("room_id IS NOT NULL"), "received_at", gap_us)
    again = F.lead("started_at").over(Window.partitionBy("room_id").orderBy("started_at"))
    until = F.coalesce("seen_again", F.lit(now).cast("timestamp_ntz"))
    return (
        slots.select("room_id", F.col("ended_at").alias("last_seen"), again.alias("seen_again"))
        .where(micros(until) - micros(F.col("last_seen")) >= gap_us)
    )


def incident_changes(current: DataFrame, parts: DataFrame, gap_us: int) -> DataFrame:
    """What new ``parts`` change: incidents to add (``change`` 1) and to take back (-1)."""
    touched = current.join(parts.select("room_id").distinct(), "room_id", "left_semi")
    after = joined(touched.unionByName(parts), gap_us)
    changes = after.withColumn("change", F.lit(1)).unionByName(touched.withColumn("change", F.lit(-1)))
    return changes.groupBy(*INCIDENT).agg(F.sum("change").cast("int").alias("change")).where("change != 0")


def current_incidents(changes: DataFrame) -> DataFrame:
    """The incidents that stand after all ``changes``."""
    return changes.groupBy(*INCIDENT).agg(F.sum("change").alias("change")).where("change > 0").select(*INCIDENT)
