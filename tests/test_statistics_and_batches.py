"""Statistics that add up over partitions and files, and merged folders of micro-batches."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from schemashift.operators import statistics
from schemashift.plans import copy_jobs
from schemashift.plans import medical as M
from schemashift.streaming import batch_folders


def _rows(spark, first, n):
    odd = F.when(F.col("id") % 10 != 0, F.col("id") % 700)
    return spark.range(first, first + n).select(
        "id", odd.cast("decimal(10,2)").alias("run"), F.concat(F.lit("é"), F.col("id") % 50).alias("part"),
        F.lit(None).cast("string").alias("none"), F.when(F.col("id") % 2 == 0, "").alias("blank"), (F.col("id") % 3).cast("string").alias("kind"))


def _profile(sketches):
    return {(r["part"], r["column_name"]): r for r in statistics.profile(sketches).collect()}


def _check(rows, found, part):
    for c in ("id", "run", "part", "none", "blank"):
        exact = rows.agg(F.count("*"), F.count_if(F.col(c).isNull()), F.min(c).cast("string"), F.max(c).cast("string"), F.count_distinct(c)).first()
        r = found[part, c]
        assert (r["row_count"], r["null_count"], r["min_value"], r["max_value"]) == tuple(exact)[:4], c
        assert r["distinct_estimate"] == pytest.approx(exact[4], rel=0.05), c
    ids = rows.approxQuantile("id", [0.5], 0.0)[0]
    spread = rows.count()
    assert abs(found[part, "id"]["median"] - ids) < 0.05 * spread and found[part, "blank"]["median"] is None


def test_only_new_or_changed_files_are_read(spark, tmp_path):
    table, kept = str(tmp_path / "table"), str(tmp_path / "kept")
    schema = _rows(spark, 0, 1).drop("kind").schema

    def add(rows):
        rows.coalesce(1).write.mode("append").partitionBy("kind").parquet(table)

    def refreshed():
        sketches, read = statistics.refresh(spark, table, schema, "kind", kept)
        return sketches, read

    first = _rows(spark, 0, 9000)
    add(first)
    sketches, read = refreshed()
    assert read == 3
    _check(first, _profile(statistics.merged(sketches)), "all")
    assert refreshed()[1] == 0
    more = _rows(spark, 9000, 3000).where("kind = '1'")
    add(more)
    sketches, read = refreshed()
    assert read == 1
    both = first.unionByName(more)
    _check(both.where("kind = '1'"), _profile(sketches), "1")
    _check(both, _profile(statistics.merged(sketches)), "all")
    shutil.rmtree(f"{table}/kind=2")
    sketches, read = refreshed()
    assert read == 0 and {r["part"] for r in sketches.collect()} == {"0", "1"}
    old = min((f"{table}/kind=1/{f}" for f in os.listdir(f"{table}/kind=1") if f.endswith(".parquet")), key=os.path.getmtime)
    os.remove(old)  # the newer file has statistics of its own
    sketches, read = refreshed()
    assert read == 0
    _check(more, _profile(sketches), "1")


def test_an_empty_table_has_no_statistics(spark, tmp_path):
    table = str(tmp_path / "table")
    os.makedirs(table)
    sketches, read = statistics.refresh(spark, table, _rows(spark, 0, 1).drop("kind").schema, "kind", str(tmp_path / "kept"))
    assert read == 0 and sketches.isEmpty()


def test_statistics_of_the_yearly_copy_equal_exact_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r["bucket"], r["column_name"]): r for r in copy_jobs.yearly_profile(spark, folder).collect()}
    copy = copy_jobs.read_copy(spark, copy_jobs.build_copy(spark, folder, "test")[1])
    for bucket, rows in (("all", copy), ("2024", copy.where("bucket = '2024'"))):
        for r in copy_jobs.quality.profile(rows.drop("bucket")).collect():
            got = found[bucket, r["column_name"]]
            assert [got[c] for c in ("null_count", "min_value", "max_value")] == [r[c] for c in ("null_count", "min_value", "max_value")]
            assert got["distinct_estimate"] == pytest.approx(r["distinct_count"], rel=0.05)
    assert len(found) == len(M.COPY_COLUMNS) * (1 + copy.select("bucket").distinct().count())


def test_few_folders_hold_many_batches():
    complete = set()
    for batch in range(300):
        complete.add(batch_folders.folder_name(batch, 1))
        width = batch_folders.FAN_OUT
        while (batch + 1) % width == 0:
            complete.add(batch_folders.folder_name(batch + 1 - width, width))
            width *= batch_folders.FAN_OUT
        chosen = batch_folders.cover(complete, 0, batch + 1)
        held = [name.rpartition("=")[2].split("-") for name in chosen]
        assert [i for h in held for i in range(int(h[0]), int(h[-1]) + 1)] == list(range(batch + 1))
        assert len(chosen) <= 15  # three of each of five sizes


def test_batches_are_merged_and_a_stop_midway_loses_nothing(spark, tmp_path):
    sink, schema = str(tmp_path), "k long, seq long, v string"

    def put(n):
        rows = [(k, 10 * n + k, f"{n}") for k in range(n % 3, 5)]
        batch_folders.write_batch(spark.createDataFrame(rows, schema), n, sink, "k", "seq")
        return rows

    def latest():
        return {r["k"]: r["seq"] for r in batch_folders.read_batches(spark, sink, schema).orderBy("seq").collect()}

    assert latest() == {}
    want = {}
    for n in range(6):
        want |= {k: seq for k, seq, _ in put(n)}
        assert latest() == want
    merged = f"{sink}/batches=0-3"
    assert spark.read.parquet(merged).count() == 5
    assert len(batch_folders.cover(batch_folders.complete_folders(spark, sink), 0, 6)) == 3
    os.remove(f"{merged}/_SUCCESS")  # as if the merge had not been committed
    assert latest() == want
    put(3)  # the batch is tried again, and with it the merge
    assert os.path.exists(f"{merged}/_SUCCESS") and latest() == want
