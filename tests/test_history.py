"""Latest readings, anomaly episodes, routing delays and backtests against plain Python."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from thermoguard.operators import history as H
from thermoguard.operators import model as M
from thermoguard.plans import batch, evaluate
from thermoguard.sources.tables import LABELED_READINGS, LABELED_SCHEMA, RAW_SCHEMA, read_table

START = dt.datetime(2026, 3, 1)


def version(row):
    id_, room, noted, temp, out_in, at = row
    texts = [(x is not None, (x or "").encode()) for x in (out_in, room, noted)]
    kind = 0 if temp is None else 1 if math.isnan(temp) else 2
    return at, kind, temp if kind == 2 else 0.0, texts


def key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


def test_latest_reading_of_each_id_in_one_run_or_several(spark):
    rng = random.Random(1)
    rows = [
        (f"i{rng.randrange(40)}", rng.choice([None, "a", "é"]), rng.choice([None, "d"]), rng.choice([None, math.nan, 1.0, -2.0]),
         rng.choice([None, "In", "Out"]), START + dt.timedelta(hours=rng.randrange(3)))
        for _ in range(400)
    ]
    best, n = {}, Counter(r[0] for r in rows)
    for r in rows:
        if r[0] not in best or version(r) > version(best[r[0]]):
            best[r[0]] = r
    want = {key((*r, n[i])) for i, r in best.items()}
    whole = H.latest_readings(spark.createDataFrame(rows, RAW_SCHEMA))
    merged = H.latest_readings(spark.createDataFrame(rows[:150], RAW_SCHEMA), H.latest_readings(spark.createDataFrame(rows[150:], RAW_SCHEMA)))
    assert {key(r) for r in whole.collect()} == want == {key(r) for r in merged.collect()}


def test_episodes_end_only_with_a_normal_moment(spark):
    rng = random.Random(2)
    rows = [
        (str(i), rng.choice(["hot", "hot", "cold", None]), None, rng.uniform(-3, 3), "In", START + dt.timedelta(minutes=20 * rng.randrange(300)), int(rng.random() < 0.4), 0)
        for i in range(500)
    ]
    rooms = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r[1]:
            rooms[r[1]][r[5]].append(r)
    want = set()
    for room, moments in rooms.items():
        for bad, run in groupby(sorted(moments.items()), lambda m: any(r[6] == 0 for r in m[1])):
            if bad:
                run = list(run)
                temps = [r[3] for _, at in run for r in at if r[6] == 0]
                want.add((room, run[0][0], run[-1][0], len(temps), min(temps), max(temps)))
    got = H.anomaly_episodes(H.room_moments(spark.createDataFrame(rows, LABELED_SCHEMA))).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_episodes_go_on_over_days_and_skip_rows_without_time_or_room(spark):
    # Readings made up for this test: (room, hours after the start, temp, label).
    readings = [
        ("a", 1, -1.0, 0), ("a", 30, -4.0, 0), ("a", 30, 9.0, 1), ("a", 30, -4.0, 0), ("a", 99, -2.0, 0),
        ("a", 100, 1.0, 1), ("a", 101, 3.0, 0), ("a", 102, 1.0, 1), ("a", 130, 1.0, 1), ("a", 160, None, 0),
        ("a", None, -9.0, 0), ("a", None, 1.0, 1), (None, 5, -9.0, 0), ("", 7, 5.0, 0), ("b", 8, 1.0, 1),
    ]
    at = lambda h: None if h is None else START + dt.timedelta(hours=h)
    rows = [(str(i), room, None, temp, "In", at(h), label, 0) for i, (room, h, temp, label) in enumerate(readings)]
    got = H.anomaly_episodes(H.room_moments(spark.createDataFrame(rows, LABELED_SCHEMA))).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        ("", at(7), at(7), 1, 5.0, 5.0),
        ("a", at(1), at(99), 4, -4.0, -1.0),
        ("a", at(101), at(101), 1, 3.0, 3.0),
        ("a", at(160), at(160), 1, None, None),
    ]


def test_delay_percentiles_are_exact(spark):
    rng = random.Random(3)
    delays = {"a": [rng.randrange(-(10**7), 10**10) for _ in range(333)], "b": [5], "c": [7] * 50 + [9] * 50}
    rows = [(route, d, n) for route, ds in delays.items() for d, n in Counter(ds).items()]
    got = {r["route"]: tuple(r)[1:] for r in H.delay_percentiles(spark.createDataFrame(rows, "route string, delay_us long, n long")).collect()}
    assert got == {r: (len(ds), *[sorted(ds)[math.ceil(p * len(ds) / 100) - 1] for p in (50, 95, 99)]) for r, ds in delays.items()}


def test_delays_count_every_copy_of_a_known_message(spark):
    at = dt.datetime(2026, 3, 29, 0, 59, 59, 999_999)  # clocks change an hour later in much of Europe
    messages = spark.createDataFrame([(1, at), (2, at)], "msg_offset long, sent_at timestamp_ntz")
    late = at + dt.timedelta(hours=3, microseconds=1)
    commits = [("n", 1, late), ("n", 1, late), ("n", 2, at - dt.timedelta(seconds=1)), ("n", None, at), ("n", 9, at)]
    got = H.routing_delays(messages, spark.createDataFrame(commits, "topic string, source_offset long, committed_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {("n", 10_800_000_001, 2), ("n", -1_000_000, 1)}


def test_holdout_reports_are_stored_and_agree_with_the_predictions(spark, small_dir):
    predictions = evaluate.evaluate_holdout(spark, small_dir)
    folder = predictions.inputFiles()[0].rsplit("/", 2)[0]
    pairs = Counter((r["label"], r["predicted"]) for r in predictions.where("split = 'test'").collect())
    cells = {(r["actual"], r["predicted"]): r["n"] for r in spark.read.parquet(f"{folder}/confusion").collect()}
    assert cells == {(a, b): pairs[a, b] for a in (0, 1) for b in (0, 1)}
    share = (pairs[0, 0] + pairs[1, 1]) / pairs.total()
    curve = spark.read.parquet(f"{folder}/curve").orderBy("epoch").collect()
    assert [r["epoch"] for r in curve] == list(range(1, 11)) and all(r["test_accuracy"] == pytest.approx(share) for r in curve)
    accuracy = {r["split"]: r for r in spark.read.parquet(f"{folder}/accuracy").collect()}
    assert accuracy["test"]["accuracy_text"].startswith(f"{share * 100:.2f}")
    assert spark.read.parquet(f"{folder}/report").count() >= 4


def test_published_rows_are_messages_the_router_can_read(spark, small_dir):
    sent = [json.loads(r["value"]) for r in batch.topic_publish(spark, small_dir).collect()]
    rows = read_table(spark, small_dir, LABELED_READINGS).collect()
    want = [(*r[:5], r["received_at"].isoformat(timespec="microseconds"), r["label"], r["category"]) for r in rows]
    keys = ["id", "room_id", "noted_date", "temp", "out/in", "received_at", "label", "category"]
    assert all(sorted(m) == sorted(keys) for m in sent)
    assert Counter(tuple(m[k] for k in keys) for m in sent) == Counter(want)
