"""Plan shapes that matter at scale."""

import os

from pyspark.sql import functions as F

from schemashift.operators import ids
from schemashift.plans import medical as M
from schemashift.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_linking_plan_has_no_python_and_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cons = read_table(spark, folder, "consultations")
    doctors = M.build_doctors(cons, M.default_as_of(cons))
    linked = M.link_doctors(cons.select("id", "doctor_name"), doctors)
    counts = linked.groupBy("doctor_id").agg(F.count_distinct("id"))
    plan = _plan(counts)
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<id:bigint,doctor_name:string>" in plan


def test_dense_ids_avoid_single_partition_window(spark):
    df = spark.range(0, 5000, 1, 8).withColumn("k", F.col("id") * 7 % 5000).drop("id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ids.assign_dense_ids(df, ["k"], "id")
        plan = _plan(out)
        assert "SinglePartition" not in plan and "Window" not in plan
        assert out.rdd.getNumPartitions() > 1
        assert out.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 5000, 5000)
        assert [r["k"] for r in out.orderBy("id").collect()] == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_range_write_splits_years_over_tasks(spark, data_dir, tmp_path):
    from schemashift.sources import layout
    folder = os.path.join(data_dir, "sf0.01")
    cons = read_table(spark, folder, "consultations").dropDuplicates(["id"])
    path = str(tmp_path / "copy")
    layout.write_ranges(cons, path, "consultation_date")
    files = [f for f in os.listdir(path) if f.startswith("bucket=")]
    assert sorted(files) == ["bucket=2021", "bucket=2022", "bucket=2023", "bucket=2024", "bucket=2025",
                             "bucket=future"]


def test_whole_visits_are_shuffled_once(spark, data_dir, tmp_path):
    from schemashift.sources import layout
    cons = read_table(spark, os.path.join(data_dir, "sf0.01"), "consultations")
    doctors = M.build_doctors(cons, M.default_as_of(cons))
    plan = _plan(layout.ranged_once(M.linked_visits(spark, cons, doctors, str(tmp_path)), "consultation_date"))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert len(exchanges) == 1 and "rangepartitioning" in exchanges[0]
