"""Jobs over the shared test tables, compared with the reference SQL run by
DuckDB, and the streaming jobs compared with their batch versions across a
stop and restart."""

import os
from decimal import Decimal

import duckdb
import pytest

from schemashift.plans import (change_jobs, check_jobs, copy_jobs, doctor_jobs, load_jobs, patient_jobs,
                               phase_jobs)
from schemashift.plans.reference_sql import QUERIES
from schemashift.streaming import jobs as stream_jobs

MODULES = (doctor_jobs, patient_jobs, load_jobs, copy_jobs, check_jobs, change_jobs, phase_jobs, stream_jobs)
TABLES = ("patients", "consultations", "prescriptions", "address_changes", "consultation_changes",
          "erasure_requests")


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = job(name)(spark, sf001)
    want = duck.execute(QUERIES[name]).fetchall()
    assert _rows(tuple(r) for r in got.collect()) == _rows(want)


def test_flagship_order(spark, sf001, duck):
    got = [tuple(r) for r in doctor_jobs.consultations_per_doctor(spark, sf001).collect()]
    assert got == [tuple(r) for r in duck.execute(QUERIES["consultations_per_doctor"]).fetchall()]


def _split_feed(spark, src, name, parts, target):
    """Copy ``name`` into ``parts`` files (by seq modulo, arrival order kept) in
    ``target``, linking the other tables; returns the part paths."""
    os.makedirs(target, exist_ok=True)
    for t in TABLES:
        if t != name:
            os.symlink(f"{src}/{t}.parquet", f"{target}/{t}.parquet")
    df = spark.read.parquet(f"{src}/{name}.parquet")
    staging = f"{target}_staging"
    df.repartition(parts).write.parquet(staging)
    return staging, sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def test_stream_sync_address_survives_restart(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    staging, files = _split_feed(spark, sf001, "address_changes", 4, folder)
    feed_dir = f"{folder}/address_changes.parquet"
    os.makedirs(feed_dir)
    for f in files[:2]:
        os.link(f"{staging}/{f}", f"{feed_dir}/{f}")
    run = str(tmp_path / "run")
    stream_jobs.stream_sync_address(spark, folder, run=run, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f"{staging}/{f}", f"{feed_dir}/{f}")
    streamed = stream_jobs.stream_sync_address(spark, folder, run=run, max_files_per_trigger=1)
    batch = change_jobs.sync_address(spark, sf001)
    assert _rows(streamed.collect()) == _rows(batch.collect())


def test_stream_merge_and_copy_match_batch(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    staging, files = _split_feed(spark, sf001, "consultations", 3, folder)
    os.makedirs(f"{folder}/consultations.parquet")
    for f in files:
        os.link(f"{staging}/{f}", f"{folder}/consultations.parquet/{f}")
    streamed = stream_jobs.stream_partitioned_copy(spark, folder, max_files_per_trigger=1)
    assert _rows(streamed.collect()) == _rows(copy_jobs.partitioned_copy(spark, sf001).collect())
    merged = stream_jobs.stream_merge_address_changes(spark, sf001)
    assert _rows(merged.collect()) == _rows(change_jobs.merge_address_changes(spark, sf001).collect())


def test_stream_doctor_names_once_per_seq(spark, sf001):
    got = stream_jobs.stream_sync_doctor_name(spark, sf001)
    assert got.count() == got.select("seq").distinct().count()
    assert _rows(got.collect()) == _rows(doctor_jobs.sync_doctor_name(spark, sf001).collect())


def test_streamed_copy_links_names_that_arrive_later(spark, data_dir, tmp_path):
    from schemashift.plans import copy_jobs
    from schemashift.streaming import jobs as stream_jobs
    rows = spark.read.parquet(f"{data_dir}/sf0.001/consultations.parquet")
    late = rows.doctor_name.contains("Martin")
    folder, run = str(tmp_path / "in"), str(tmp_path / "run")
    rows.where(~late | late.isNull()).write.parquet(f"{folder}/consultations.parquet")
    stream_jobs.stream_partitioned_copy(spark, folder, run=run)
    rows.where(late).write.mode("append").parquet(f"{folder}/consultations.parquet")
    got = stream_jobs.stream_partitioned_copy(spark, folder, run=run).collect()
    assert sorted(map(str, got)) == sorted(map(str, copy_jobs.partitioned_copy(spark, folder).collect()))


def test_streamed_copy_keeps_stored_rows_and_reads_new_files_only(spark, sf001, tmp_path):
    folder, run = str(tmp_path / "in"), tmp_path / "run"
    rows = spark.read.parquet(f"{sf001}/consultations.parquet")
    rows.where("id % 3 > 0").write.parquet(f"{folder}/consultations.parquet")
    stream_jobs.stream_partitioned_copy(spark, folder, run=str(run))
    stored = {p: p.stat().st_mtime_ns for p in run.glob("consultations_partitioned/**/*.parquet")}
    rows.where("id % 3 = 0 or id % 7 = 0").write.mode("append").parquet(f"{folder}/consultations.parquet")
    got = stream_jobs.stream_partitioned_copy(spark, folder, run=str(run)).collect()
    assert _rows(got) == _rows(copy_jobs.partitioned_copy(spark, sf001).collect())
    new = [str(p) for p in run.glob("consultations_partitioned/**/*.parquet") if p not in stored]
    assert all(p.stat().st_mtime_ns == t for p, t in stored.items()) and spark.read.parquet(*new).where("id % 3 > 0").isEmpty()


def test_streamed_drift_equals_the_check_across_a_restart(spark, sf001, tmp_path):
    folder, run = str(tmp_path / "in"), str(tmp_path / "run")
    staging, files = _split_feed(spark, sf001, "address_changes", 3, folder)
    os.makedirs(f"{folder}/address_changes.parquet")
    os.link(f"{staging}/{files[0]}", f"{folder}/address_changes.parquet/{files[0]}")
    first = stream_jobs.stream_sync_drift(spark, folder, run=run, max_files_per_trigger=1).first()
    for f in files[1:]:
        os.link(f"{staging}/{f}", f"{folder}/address_changes.parquet/{f}")
    last = stream_jobs.stream_sync_drift(spark, folder, run=run, max_files_per_trigger=1).first()
    checked = phase_jobs.check_sync_drift(spark, sf001).where("evolution = 'A'").first()
    assert tuple(last) == tuple(checked) and first.drift_rows != last.drift_rows
    assert spark.read.parquet(f"{run}/drift_by_batch").count() == 4
