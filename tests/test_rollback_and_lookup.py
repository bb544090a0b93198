"""Undoing a contraction without loss, and lookups by any of several columns."""

import os

import pytest
from pyspark.sql import functions as F

from schemashift.plans import change_jobs, lookup_jobs, phase_jobs, rollback_jobs
from schemashift.plans import medical as M
from schemashift.sources import clustering
from schemashift.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_old_columns_are_as_if_never_contracted(spark, folder):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in rollback_jobs.rollback_without_loss(spark, folder).collect()}
    patients, feed = (read_table(spark, folder, t) for t in ("patients", "address_changes"))
    synced = M.sync_address(patients, feed)
    _, merged = change_jobs.merged_consultations(spark, folder, f"{spark.conf.get('spark.checkpoint.dir')}/merged_for_test")
    given = read_table(spark, folder, "consultations").dropDuplicates(["id"])
    for table, now, before, columns in (("patients", synced, patients, (*M.ADDRESS_FIELDS, "gender")),
                                        ("consultations", merged, given, ("doctor_name",))):
        for c in columns:
            pairs = now.select("id", F.col(c).alias("now")).join(before.select("id", F.col(c).alias("old"), F.lit(1).alias("was")), "id", "left")
            want = pairs.agg(F.count("*"), F.count("now"), F.count_distinct("now"), F.count_if(F.expr("was = 1 and not (now <=> old)"))).first()
            assert found.pop((table, c)) == tuple(want), c
    assert not found


def test_lookups_equal_filters(spark, folder):
    _, _, v2 = phase_jobs.reopen(spark, folder, "test")
    visits = v2.read(spark, M.COPY)
    one = visits.where("doctor_id is not null").orderBy("id").first()
    day = one.consultation_date.date()
    of_day = F.to_date("consultation_date") == F.lit(day)
    want = {"patient": F.col("patient_id") == one.patient_id, "doctor": F.col("doctor_id") == one.doctor_id, "day": of_day,
            "doctor_day": (F.col("doctor_id") == one.doctor_id) & of_day}
    got = lookup_jobs.lookup_by_any_key(spark, folder, one.patient_id, one.doctor_id, day).collect()
    for name, condition in want.items():
        assert sorted(r.id for r in got if r.lookup == name) == sorted(r.id for r in visits.where(condition).select("id").collect())
    assert lookup_jobs.lookup_by_any_key(spark, folder, -1, -1).where("lookup <> 'day'").isEmpty()
    assert {r.lookup for r in lookup_jobs.lookup_by_any_key(spark, folder).collect()} >= {"patient", "doctor", "day"}


def test_a_lookup_by_any_column_opens_few_files(spark, tmp_path):
    rows = spark.range(40_000).select("id", *(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(5000)).alias(c) for k, c in enumerate("abc")))
    clustering.write_by_any(rows, str(tmp_path), "abc", files=64)
    assert spark.read.parquet(f"{tmp_path}/files").count() == 64
    for column in "abc":
        opened = clustering.files_with(spark, str(tmp_path), column, 1234, 1234)
        assert len(opened) < 32
        assert clustering.lookup(spark, str(tmp_path), **{column: (1234, 1234)}).count() == rows.where(f"{column} = 1234").count()
