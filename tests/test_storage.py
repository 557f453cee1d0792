"""Replaced tables and rows that are added once, also when a writer is lost on the way."""

import json

import pytest

from thermoguard.operators import model as M
from thermoguard.operators.serving import load_model, stored_model
from thermoguard.plans import batch
from thermoguard.sources.storage import Folder, append_once, finish_batches, read_current, replace_table
from thermoguard.sources.tables import MESSAGE_SCHEMA
from thermoguard.sources.topics import publish, subscribe


def values(df):
    return sorted(r[0] for r in df.collect())


class Lost(Exception):
    """Stands for a writer that is lost."""


def lose_after(monkeypatch, moves):
    original, left = Folder.move, [moves]

    def move(self, old, new):
        if left[0] == 0:
            raise Lost
        left[0] -= 1
        original(self, old, new)

    monkeypatch.setattr(Folder, "move", move)


def test_a_table_is_replaced_as_a_whole(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_current(spark, target)
    replace_table(spark.range(5), target)
    old = read_current(spark, target)
    assert values(replace_table(spark.range(10, 13), target)) == values(read_current(spark, target)) == [10, 11, 12]
    assert values(old) == [0, 1, 2, 3, 4]  # who reads during the switch sees one whole version
    monkeypatch.setattr(Folder, "create", lambda self, name: (_ for _ in ()).throw(Lost()))
    with pytest.raises(Lost):
        replace_table(spark.range(2), target)
    assert values(read_current(spark, target)) == [10, 11, 12]


@pytest.mark.parametrize("moves", range(6))
def test_a_lost_batch_is_added_once(spark, tmp_path, monkeypatch, moves):
    target = str(tmp_path / "rows")
    append_once(spark.range(3), target, "a")
    with monkeypatch.context() as m:
        lose_after(m, moves)
        try:
            append_once(spark.range(10, 14).repartition(3), target, "b")
        except Lost:
            pass
    assert moves == 5 or not Folder(spark, target).exists("_added/b")
    append_once(spark.range(10, 14).repartition(3), target, "b")
    assert not append_once(spark.range(10, 14), target, "b")
    assert values(spark.read.parquet(target)) == [0, 1, 2, 10, 11, 12, 13]


def test_a_lost_publication_repeats_no_message(spark, tmp_path, monkeypatch):
    rows = spark.range(40).repartition(4)
    with monkeypatch.context() as m:
        lose_after(m, 3)
        with pytest.raises(Lost):
            publish(rows, topic="t", root=str(tmp_path), batch="first")
    publish(spark.range(100, 110), topic="t", root=str(tmp_path), batch="second")  # finishes the first
    publish(rows, topic="t", root=str(tmp_path), batch="first")
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/t").collect()
    assert sorted(json.loads(r["payload"])["id"] for r in stored) == [*range(40), *range(100, 110)]
    assert len({r["msg_offset"] for r in stored}) == 50
    query = subscribe(spark, f"{tmp_path}/t").writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == 50


def test_files_of_partitions_stay_in_them(spark, tmp_path):
    rows = spark.range(6).selectExpr("id", "id % 2 AS side")
    append_once(rows, str(tmp_path / "x"), "0", ["side"])
    finish_batches(spark, str(tmp_path / "x"))
    assert values(spark.read.parquet(str(tmp_path / "x")).where("side = 1")) == [1, 3, 5]


def test_the_labeled_table_is_found_by_name(spark, odd_dir, small_dir, tmp_path):
    target = str(tmp_path)
    batch.prepare_readings_job(spark, small_dir, target)
    second = batch.prepare_readings_job(spark, odd_dir, target)
    assert read_current(spark, batch.labeled_table(target)).count() == second.count() == batch._raw(spark, odd_dir).count()


def test_a_stored_model_is_not_fitted_again(spark, tmp_path):
    path = str(tmp_path / "models/serving")
    assert load_model(spark, path) is None
    first = M.LinearModel({t: 0.5 for t in M.FEATURE_TERMS}, {t: 2.0 for t in M.FEATURE_TERMS}, {t: 0.1 for t in M.FEATURE_TERMS}, 1 / 3, "serving")
    assert stored_model(spark, path, lambda: first) == first
    assert stored_model(spark, path, lambda: pytest.fail("fitted again")) == load_model(spark, path) == first
