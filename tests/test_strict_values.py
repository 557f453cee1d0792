"""Values that are easy to get wrong: constant columns, NaN, odd payloads, empty text."""

import json

import pytest
from pyspark.sql import functions as F
from thermoguard.operators import model as M
from thermoguard.operators.messages import judged, routed
from thermoguard.operators.prepare import fit_moments, prepare_readings
from thermoguard.sources.csv_files import parse_export_lines, read_export_files, read_labeled_csv, write_labeled_csv
from thermoguard.sources.tables import LABELED_READINGS, read_table
from thermoguard.sources.topics import json_object


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_a_constant_column_has_no_deviation(spark, parts):
    raw = spark.range(1000).select(F.lit(7.7).alias("temp")).repartition(parts)
    m = fit_moments(raw)
    assert (m.mean, m.deviation) == (7.7, 0.0)
    assert {tuple(r) for r in prepare_readings(raw).distinct().collect()} == {(0.0, 1, 3)}


def test_nan_is_null_in_json(spark):
    row = spark.createDataFrame([(float("nan"), "a"), (1.5, "b")], "temp double, id string")
    got = [json.loads(r[0]) for r in row.select(json_object(row)).collect()]
    assert got == [{"temp": None, "id": "a"}, {"temp": 1.5, "id": "b"}]


def test_scaler_refuses_unknown_locations(spark):
    rows = spark.createDataFrame([(0.5, "In", 3, 1), (0.1, "inside", 3, 1)], "temp double, out_in string, category int, label int")
    with pytest.raises(Exception, match="cannot fit: 1 rows"):
        M.scaler_fit(rows).collect()


# Deliberately odd payloads, made up for the test.
GOOD = '{"temp":0.5,"out/in":"In","category":3}'
MALFORMED = [GOOD + " junk", GOOD + '{"a":1}', GOOD.replace('"', "'"), GOOD + "," + GOOD, "[1]", "42", "null", "", "{bad"]
MALFORMED += [GOOD + ',{"#end":0}] junk', GOOD + ',"#end":0} junk', GOOD[:-1] + ',"x":-INF}', GOOD[:-1] + ',"x":+INF}']


def messages(spark, payloads):
    return spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "msg_offset long, payload binary")


def test_only_one_whole_object_is_accepted(spark):
    got = judged(messages(spark, [*MALFORMED, GOOD, GOOD + " \n", GOOD[:-1] + ',"x":"-INF \\" INF"}', GOOD.replace("0.5", '"0.5\\n"')])).orderBy("msg_offset")
    assert [r["reason"] for r in got.collect()] == ["malformed"] * len(MALFORMED) + [None, None, None, "invalid_value"]


def test_only_plain_and_exponent_forms_are_numbers(spark, tmp_path):
    temps = {"70": 70.0, "-1.5e1": -15.0, ".5": 0.5, "70F": None, "1.5d": None, "0x1p3": None, " 7": None, "NA": None, "1e999": None}
    lines = [("f", 1, "id,temp"), *[("f", i, f"{i},{t}") for i, t in enumerate(temps, 2)]]
    parsed = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert {list(temps)[int(r["id"]) - 2]: r["temp"] for r in parsed.collect()} == temps
    (tmp_path / "a.csv").write_text("\n".join(line for _, _, line in lines))
    assert sorted(str(r["temp"]) for r in read_export_files(spark, str(tmp_path)).collect()) == sorted(map(str, temps.values()))


def test_empty_text_and_null_differ_in_csv(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, LABELED_READINGS).limit(3).withColumn("room_id", F.lit("")).withColumn("noted_date", F.lit(None).cast("string"))
    write_labeled_csv(rows, str(tmp_path / "out"))
    assert {(r["room_id"], r["noted_date"]) for r in read_labeled_csv(spark, str(tmp_path / "out")).collect()} == {("", None)}
