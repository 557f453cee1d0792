"""Jobs that go on where they stopped give the results of plain Python over all rows at once."""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from thermoguard.operators import history as H
from thermoguard.operators import intervals as I
from thermoguard.operators import model as M
from thermoguard.operators import quantiles as Q
from thermoguard.plans import live
from thermoguard.sources.storage import append_once
from thermoguard.sources.tables import MESSAGE_SCHEMA, MODEL_PARAMS_SCHEMA
from thermoguard.streaming.runner import StreamPaths

START = dt.datetime(2026, 3, 28, 22)
HOUR = dt.timedelta(hours=1)
READINGS = "id string, room_id string, received_at timestamp_ntz, temp double"


def made_readings(seed, n=900):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + HOUR * r.choice([r.randint(0, 500), r.random() * 500, 24 * r.randint(0, 20)])
        temp = r.choice([None, math.nan, math.inf, 21.0, 21.0, r.gauss(20, 4), r.gauss(20, 4)])
        room = r.choice(["a", "a", "a", "A", "b", "steady", None])
        rows.append((str(i), room, at, 19.3 if room == "steady" else temp))
    return rows + rows[:40]


def test_silences_equal_comparing_neighbours(spark):
    rows = [(room, START + HOUR * h) for room, hours in {"a": [0, 0, 10, 82, 82, 300], "b": [5, 76.999, 149], "c": [400], None: [500]}.items() for h in hours]
    rows += [("busy", START + HOUR * h / 3) for h in range(1300)]
    got = I.silences(spark.createDataFrame(rows, "room_id string, received_at timestamp_ntz"), 72 * 3600 * 1_000_000).collect()
    at = lambda h: START + HOUR * h
    assert {tuple(r) for r in got} == {
        ("a", at(10), at(82)), ("a", at(82), at(300)), ("a", at(300), None), ("b", at(76.999), at(149)), ("b", at(149), None), ("c", at(400), None),
    }


def test_commit_problems(spark):
    messages = spark.createDataFrame([(1, True), (2, True), (3, False), (4, False), (5, True)], "msg_offset long, sound boolean")
    commits = spark.createDataFrame([(2,), (2,), (3,), (3,), (3,), (5,), (None,), (None,), (99,), (99,)], "source_offset long")
    assert {tuple(r) for r in H.commit_problems(messages, commits).collect()} == {(1, "lost", 0), (2, "repeated", 2), (3, "repeated", 3)}


def anomaly(i, room, hours, topic="iot_anormal"):
    return (i, topic, 0, START + HOUR * hours, bytearray(json.dumps({"room_id": room}).encode()))


def test_late_anomalies_correct_incidents(spark, tmp_path):
    r = random.Random(5)
    rows = [anomaly(i, r.choice(["a", "b", "B", None, 7]), r.choice([r.random() * 400, 6 * r.randint(0, 60)]), r.choice(["iot_anormal"] * 4 + ["iot_normal"])) for i in range(300)]
    rows.append((999, "iot_anormal", 0, START, bytearray(b"[broken")))
    want, times = set(), defaultdict(list)
    for _, topic, _, at, payload in rows:
        if topic == "iot_anormal" and payload != b"[broken" and isinstance(json.loads(payload)["room_id"], str):
            times[json.loads(payload)["room_id"]].append(at)
    for room, own in times.items():
        own.sort()
        cuts = [0, *[i for i in range(1, len(own)) if own[i] - own[i - 1] >= 6 * HOUR], len(own)]
        want |= {(room, own[a], own[b - 1], b - a) for a, b in zip(cuts, cuts[1:])}
    log, seen = str(tmp_path / "log"), set()
    for name, at in enumerate([0, 60, 61, 150, 301]):
        part = rows[at : [60, 61, 150, 301, 301][name]]
        live.follow_incidents(spark.createDataFrame(part, MESSAGE_SCHEMA), f"{name}", log)
        live.follow_incidents(spark.createDataFrame(part, MESSAGE_SCHEMA), f"{name}", log)  # a repeated batch changes nothing
        seen |= {tuple(x) for x in live.read_incidents(spark, log).collect()}
    assert {tuple(x) for x in live.read_incidents(spark, log).collect()} == want
    assert seen - want  # some were reported and then corrected
    cut = START + 100 * HOUR
    assert {tuple(x) for x in live.read_incidents(spark, log, ended_before=cut).collect()} == {w for w in want if w[2] < cut}


def test_percentiles_stay_within_their_ranks_over_deliveries(spark, tmp_path):
    r = random.Random(2)
    rows = [(str(i), r.choice(["a", None]), START + HOUR * r.randint(0, 300), r.choice([r.gauss(20, 5), r.gauss(20, 5), 21.0, None, math.nan])) for i in range(30_000)]
    for name in range(3):
        append_once(Q.summaries(spark.createDataFrame(rows[name::3], READINGS)), str(tmp_path / "s"), str(name))
    groups = defaultdict(list)
    for _, room, at, temp in rows:
        if temp is not None and not math.isnan(temp):
            groups[room, "week", at.date() - dt.timedelta(days=at.weekday())].append(temp)
            groups[room, "month", at.date().replace(day=1)].append(temp)
    got = Q.percentiles(spark.read.parquet(str(tmp_path / "s"))).collect()
    assert {(r["room_id"], r["period"], r["starts"]): r["n"] for r in got} == {k: len(v) for k, v in groups.items()}
    for row in got:
        own = groups[row["room_id"], row["period"], row["starts"]]
        for p, x in ((5, row["p05"]), (50, row["p50"]), (95, row["p95"])):
            assert sum(t <= x for t in own) * 100 >= (p - 1) * len(own) and sum(t >= x for t in own) * 100 >= (99 - p) * len(own)


FILES = {
    "a/1.csv": ["id,temp,out/in", "1,20,In", "2,NA,Out", "3,warm,In", "4,24.5,"],
    "a/2.csv": ["﻿temp,id,room_id,out/in", "70F,5,r,In", "-1e1,6,NA,in", ",7,r,Out", "", '22,"8,""x""",r,In'],
    "b/1.csv": ["id,temp", "9,", "10,20"],
}


def lines_of(spark, *names):
    rows = [(n, i, line) for n in names for i, line in enumerate(FILES[n], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_arriving_files_are_judged_by_all_files_so_far(spark, tmp_path):
    temps = {"1": 20, "2": None, "3": "bad", "4": 24.5, "5": "bad", "6": -10, "7": None, '8,"x"': 22, "9": None, "10": 20}
    files = {"a/1.csv": ["1", "2", "3", "4"], "a/2.csv": ["5", "6", "7", '8,"x"'], "b/1.csv": ["9", "10"]}
    want, upto = {}, []
    for own in files.values():
        upto += [temps[i] for i in own if temps[i] != "bad"]
        present = [t for t in upto if t is not None]
        m = fmean(present)
        s = math.sqrt(sum((t - m) ** 2 for t in present) / len(upto))
        want |= {i: None if temps[i] == "bad" else 0.0 if temps[i] is None else (temps[i] - m) / s for i in own}
    for run, deliveries in {"one": [list(FILES)], "three": [[n] for n in FILES], "two": [list(FILES)[:1], list(FILES)[1:]]}.items():
        for name, own in enumerate(deliveries):
            for _ in range(2):  # a repeated delivery adds nothing
                live.prepare_delivery(lines_of(spark, *own), f"{name}", f"{tmp_path}/{run}")
        rows = spark.read.parquet(f"{tmp_path}/{run}/labeled_readings").collect()
        assert len(rows) == len(want) and {r["id"] for r in rows} == set(want)
        for r in rows:
            z = want[r["id"]]
            assert r["temp"] == z or math.isclose(r["temp"], z, abs_tol=1e-9)
            assert r["label"] == (None if z is None else int(0 <= z <= 2)) and (r["category"] is None) == (z is None)
        sent = spark.read.parquet(f"{tmp_path}/{run}/topics/iot_topic").collect()
        assert sorted(json.loads(r["payload"])["id"] for r in sent) == sorted(want)


def test_files_before_the_first_temperature(spark, tmp_path):
    empty = spark.createDataFrame([("0", 1, "id,temp"), ("0", 2, "x,"), ("0", 3, "y,bad")], "file_name string, line_no int, line string")
    live.prepare_delivery(empty, "0", str(tmp_path))
    live.prepare_delivery(lines_of(spark, "b/1.csv"), "1", str(tmp_path))
    got = {r["id"]: r["temp"] for r in spark.read.parquet(f"{tmp_path}/labeled_readings").collect()}
    assert got == {"x": None, "y": None, "9": 0.0, "10": 0.0}


# Rejected payloads made up for the test, with what becomes of them under a model that follows the sign of temp.
REJECTS = {
    '{"temp":0.5,"out/in":" oUT ","category":3}': ("iot_normal", None),
    '{"temp":-0.5,"out/in":"in"}': ("iot_anormal", None),
    '{"out/in":"In"}': ("iot_anormal", None),
    '{"temp":NaN,"out/in":"In","category":9}': ("iot_anormal", None),
    '{"temp":null,"out/in":"IN","category":"x"}': ("iot_anormal", None),
    '{"temp":"1.5","out/in":"In","category":null}': ("iot_normal", None),
    '{"temp":"NaN","out/in":"In","category":1}': ("reject", "invalid_value"),
    '{"temp":"warm","out/in":"In"}': ("reject", "missing_field"),
    '{"temp":1}': ("reject", "missing_field"),
    '{"temp":1,"out/in":"İn","category":1}': ("reject", "invalid_value"),
    "{broken": ("reject", "malformed"),
}


def message_table(spark, rows, data_dir, name="0"):
    table = [(i, "iot_topic", 0, at, bytearray(p.encode())) for i, at, p in rows]
    spark.createDataFrame(table, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data_dir}/topic_messages.parquet")


def test_rejects_are_repaired_and_routed_once(spark, tmp_path):
    params = [("m", t, 0.0, 1.0, float(t == "temp")) for t in M.FEATURE_TERMS] + [("m", "intercept", None, None, 0.0)]
    spark.createDataFrame(params, MODEL_PARAMS_SCHEMA).write.parquet(f"{tmp_path}/model_params.parquet")
    rows = [(i, START, p) for i, p in enumerate(REJECTS)]
    message_table(spark, [*rows, (50, START, '{"temp":1,"out/in":"In","category":3}')], tmp_path)
    paths = StreamPaths(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    want = {(i, *REJECTS[p]) for i, _, p in rows}
    for _ in range(2):
        got = live.replay_rejects(spark, str(tmp_path), "m", paths).collect()
        assert len(got) == len(want) and {(r["msg_offset"], r["route"], r["reason"]) for r in got} == want
        message_table(spark, rows[:4], tmp_path)  # the same rejects arrive again
    payloads = {r["msg_offset"]: r["payload"] for r in spark.read.parquet(paths.output).collect()}
    assert json.loads(payloads[1]) == {"temp": -0.5, "out/in": "In", "category": 2, "prediction": "Anomalik"}


@pytest.fixture
def labeled_by_month(spark, tmp_path):
    """Writes labeled readings whose rule turns around from one month to the next."""

    def write(sign, folder):
        r = random.Random(3)
        rows = []
        for i in range(400):
            at = dt.datetime(2026, 1 + i // 100, 3) + HOUR * r.randint(0, 600)
            temp = r.gauss(0, 1)
            label = int(sign * temp * (1 if at.month < 3 else -9) > 0) if i >= 100 else 1
            rows.append((str(i), "a", None, temp, r.choice(["In", "Out"]), at, label, int(temp > 0)))
        schema = "id string, room_id string, noted_date string, temp double, out_in string, received_at timestamp_ntz, label int, category int"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/labeled_readings.parquet")

    return write


def test_each_month_has_its_own_lasting_model(spark, tmp_path, labeled_by_month):
    payload = '{"temp":2,"out/in":"In","category":1}'
    first, changed = tmp_path / "a", tmp_path / "b"
    labeled_by_month(1, first)
    labeled_by_month(-1, changed)
    paths = StreamPaths(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    months = [dt.datetime(2025, 12, 31), dt.datetime(2026, 2, 9), dt.datetime(2026, 3, 1), dt.datetime(2026, 7, 1)]
    message_table(spark, [*[(i, at, payload) for i, at in enumerate(months)], (9, START, "{broken")], first)
    got = {r["msg_offset"]: r for r in live.serve_monthly_models(spark, str(first), paths).collect()}
    # Both labels are first known in February, so March has the first model.
    assert [got[i]["model_month"] for i in (0, 1, 2, 3, 9)] == [dt.date(2026, 3, 1)] * 3 + [dt.date(2026, 7, 1), None]
    assert got[2]["prediction"] == "Normal" and (got[9]["route"], got[9]["reason"]) == ("reject", "malformed")
    stored = M.frozen_model(spark.read.parquet(f"{paths.checkpoint}_models/2026-03"), "2026-03")
    rows = spark.read.parquet(f"{first}/labeled_readings.parquet").where("received_at < '2026-03-01'")
    assert stored.coefficients == pytest.approx(M.fit_logistic(rows).coefficients)
    # A new run over changed rows loads the stored models.
    spark.read.parquet(f"{changed}/labeled_readings.parquet").write.mode("overwrite").parquet(f"{first}/labeled_readings.parquet")
    message_table(spark, [(20, months[2], payload)], first)
    again = {r["msg_offset"]: r for r in live.serve_monthly_models(spark, str(first), paths).collect()}
    assert len(again) == 6 and again[20]["prediction"] == "Normal" and all(again[i] == got[i] for i in got)
