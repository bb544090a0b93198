"""Jobs of the range re-layout: consultations copied into yearly partitions
(2021..2025 plus an open 'future' range), read back with partition pruning,
inventoried, reconciled with the source, caught up, and clustered by patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators import ids, quality, statistics
from schemashift.plans import medical as M
from schemashift.session import new_run_dir
from schemashift.sources import layout
from schemashift.sources.specs import CONSULTATIONS
from schemashift.sources.tables import read_table

DEFAULT_SCAN = ("2024-01-01 00:00:00", "2025-01-01 00:00:00")


def linked_consultations(spark: SparkSession, cons: DataFrame, run: str) -> DataFrame:
    """Consultations with doctor_id, exported copies included, in the 13-column copy order."""
    doctors_path = f"{run}/doctors"
    M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(doctors_path)
    return M.linked_visits(spark, cons, spark.read.parquet(doctors_path), run)


def write_copy(spark: SparkSession, rows: DataFrame, run: str) -> str:
    """Write the yearly layout of ``rows``, copies once; dates before 2021 are quarantined in it."""
    path = f"{run}/{M.COPY}"
    layout.write_once(rows, path, "consultation_date")
    return path


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    return layout.read_rejected(spark, path, M.copy_schema())


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    return layout.read_layout(spark, path, M.copy_schema())


def build_copy(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    rows = linked_consultations(spark, read_table(spark, folder, "consultations"), run)
    return run, write_copy(spark, rows, run)


def bucket_summary(spark: SparkSession, copy: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rows, exact fee total, linked rows and date extremes per declared bucket
    plus 'rejected'; empty buckets give zero counts and NULL dates."""
    def stats(df):
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum("fee_amount").alias("fee_total"),
                      F.count_if(F.col("doctor_id").isNotNull()).alias("linked"),
                      F.min("consultation_date").alias("min_date"), F.max("consultation_date").alias("max_date"))
    per_bucket = copy.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("fee_amount").alias("fee_total"),
        F.count_if(F.col("doctor_id").isNotNull()).alias("linked"),
        F.min("consultation_date").alias("min_date"), F.max("consultation_date").alias("max_date"))
    rej = stats(rejects).withColumn("bucket", F.lit(layout.REJECTED))
    labels = [b.label for b in layout.YEARLY] + [layout.REJECTED]
    declared = spark.createDataFrame([(b, i) for i, b in enumerate(labels)], "bucket string, _pos int")
    found = per_bucket.unionByName(rej)
    return (declared.join(found, "bucket", "left").orderBy("_pos").select(
        "bucket", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("fee_total", F.lit(0)).cast("decimal(20,2)").alias("fee_total"),
        F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked"), "min_date", "max_date"))


def range_route(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (id, consultation_date) with its yearly bucket; dates before
    2021 are rejects (bucket NULL) and quarantined with their date."""
    run = new_run_dir(spark, "range_route")
    cons = read_table(spark, folder, "consultations").select("id", "consultation_date").distinct()
    routed = cons.withColumn("bucket", layout.route_expr(F.col("consultation_date"), layout.YEARLY)) \
        .withColumn("rejected", F.col("bucket").isNull())
    routed.write.parquet(f"{run}/routed")
    out = spark.read.parquet(f"{run}/routed")
    out.where("rejected").write.parquet(f"{run}/quarantine/consultations")
    return out


def partitioned_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy linked consultations into the yearly layout; summarise each bucket."""
    _, path = build_copy(spark, folder, "partitioned_copy")
    return bucket_summary(spark, read_copy(spark, path), read_rejected(spark, path))


def pruned_scan(spark: SparkSession, folder: str, lo: str = DEFAULT_SCAN[0], hi: str = DEFAULT_SCAN[1]) -> DataFrame:
    """Consultations with lo <= date < hi, reading only overlapping partitions."""
    _, path = build_copy(spark, folder, "pruned_scan")
    df = layout.read_range(spark, path, M.copy_schema(), "consultation_date", lo, hi)
    return df.select("id", "patient_id", "consultation_date", "fee_amount")


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, data files and bytes of every declared partition of the copy."""
    _, path = build_copy(spark, folder, "partition_inventory")
    return layout.partition_stats(spark, path, M.copy_schema())


def consultations_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows of the copy, every partition, without the bucket column."""
    _, path = build_copy(spark, folder, "consultations_legacy")
    return read_copy(spark, path).drop("bucket").select(*M.COPY_COLUMNS)


def consultations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows per calendar year (2026 and later each on their own)."""
    copy = consultations_legacy(spark, folder)
    return (copy.groupBy(F.year("consultation_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("consultation_count")).orderBy("year"))


def latest_consultations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest visits of the copy (a top-k, ties to the smaller id)."""
    copy = consultations_legacy(spark, folder)
    return (copy.orderBy(F.desc("consultation_date"), F.asc("id")).limit(10)
            .select("id", "patient_id", "consultation_date", "doctor_name"))


def consultation_summary(spark: SparkSession, folder: str) -> DataFrame:
    copy = consultations_legacy(spark, folder)
    return copy.agg(F.count(F.lit(1)).alias("total_rows"), F.min("consultation_date").alias("earliest"),
                    F.max("consultation_date").alias("latest"),
                    F.count_distinct("patient_id").alias("distinct_patients"))


def reconcile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consultations against the copy by id, over the 12 initial
    columns: missing, extra and changed rows.  Rows are compared by digests, so notes and other long texts stay where they are."""
    run, path = build_copy(spark, folder, "reconcile_tables")
    before = read_table(spark, folder, "consultations")
    return quality.reconcile_by_digest(before, read_copy(spark, path), "id", CONSULTATIONS.names[1:], f"{run}/differing")


def catch_up(spark: SparkSession, source: DataFrame, path: str, run: str) -> DataFrame:
    """Append to the copy at ``path`` the distinct source rows dated 2021 or
    later whose (id, consultation_date) it lacks; earlier rows are quarantined.
    Returns the appended rows (id, consultation_date, bucket), read back.

    Rows already in the copy are never rewritten, and a rerun appends nothing
    because the anti-join then finds every key."""
    have = read_copy(spark, path).select("id", "consultation_date")
    missing = source.join(have, ["id", "consultation_date"], "left_anti")
    routed, rejects = layout.route_ranges(missing, "consultation_date")
    routed.write.parquet(f"{run}/_appended")
    added = spark.read.parquet(f"{run}/_appended")
    added.write.mode("append").partitionBy("bucket").parquet(path)
    rejects.write.mode("append").parquet(f"{run}/quarantine/{M.COPY}_catch_up")
    return added.select("id", "consultation_date", "bucket")


def clustered_lookup(spark: SparkSession, folder: str, patient_id: int | None = None) -> DataFrame:
    """All consultations (copies once) of one patient, from a copy clustered by
    patient_id.  Without a patient id, the most frequent one is looked up."""
    run = new_run_dir(spark, "clustered_lookup")
    cons = M.distinct_consultations(read_table(spark, folder, "consultations"))
    path = f"{run}/consultations_by_patient"
    layout.write_clustered(cons, path, "patient_id")
    if patient_id is None:
        top = (cons.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("patient_id")).limit(1).collect())
        patient_id = top[0]["patient_id"] if top else -1
    hit = layout.lookup(spark, path, CONSULTATIONS.struct(), patient_id=patient_id)
    return hit.select("id", "consultation_date", "doctor_name", "fee_amount")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics per column of consultations, all rows."""
    return quality.profile(read_table(spark, folder, "consultations"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`column_profile` with a HyperLogLog++ distinct estimate (1% rsd)."""
    prof = quality.profile(read_table(spark, folder, "consultations"), approx_rsd=0.01)
    return prof.select("column_name", "null_count", "distinct_estimate", "min_value", "max_value")


def profile_copy(spark: SparkSession, path: str, kept: str) -> DataFrame:
    """Statistics of every column of the yearly copy at ``path``, for each year and for 'all' of them.

    They are kept in the folder ``kept``; the next call with it reads only files that have come since."""
    by_year, _ = statistics.refresh(spark, path, M.copy_schema(), "bucket", kept)
    stored = by_year.where(F.col("part") != layout.REJECTED)
    return statistics.profile(stored.unionByName(statistics.merged(stored))).withColumnRenamed("part", "bucket")


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate statistics of the yearly copy by year and column, as a first look at what a migration moved."""
    run, path = build_copy(spark, folder, "yearly_profile")
    return profile_copy(spark, path, f"{run}/statistics")


def new_consultations(feed: DataFrame) -> DataFrame:
    """New visits of the feed: op 'I' with no id yet, copies once."""
    return feed.where((F.col("op") == "I") & F.col("id").isNull()).dropDuplicates(["seq"])


def append_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids after the current maximum for new visits, in seq order; the
    consultations table is written with them appended."""
    run = new_run_dir(spark, "append_with_ids")
    cons = read_table(spark, folder, "consultations")
    new = new_consultations(read_table(spark, folder, "consultation_changes"))
    numbered = ids.append_with_ids(cons, new.drop("id"), ["seq"], "id")
    numbered.write.parquet(f"{run}/new_ids")
    assigned = spark.read.parquet(f"{run}/new_ids")
    cons.unionByName(assigned.select(*CONSULTATIONS.names)).write.parquet(f"{run}/consultations")
    return assigned.select("seq", "id", "patient_id")


def repoint_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions (copies once) with the date of their consultation, the second half of the yearly copy's key.

    Written by ``status``: 'ok' rows are the new prescriptions table; 'quarantined' ones belong to a
    consultation that the copy lacks, 'orphan' ones to none."""
    run = new_run_dir(spark, "repoint_prescriptions")
    once = read_table(spark, folder, "prescriptions").dropDuplicates(["id"])
    dates = (read_table(spark, folder, "consultations").select(F.col("id").alias("_cid"), "consultation_date")
             .dropDuplicates(["_cid"]))
    held = layout.route_expr(F.col("consultation_date"), layout.YEARLY).isNotNull()
    status = F.when(F.col("_cid").isNull(), "orphan").when(held, "ok").otherwise("quarantined")
    pointed = once.join(dates, F.col("consultation_id") == F.col("_cid"), "left").withColumn("status", status).drop("_cid")
    pointed.write.partitionBy("status").parquet(f"{run}/prescriptions")
    return spark.read.schema(pointed.schema).parquet(f"{run}/prescriptions").select("id", "consultation_id", "consultation_date", "status")


def extend_partitions(spark: SparkSession, folder: str, first: int = 2020, last: int = 2026) -> DataFrame:
    """Extend the yearly layout to ``first``..``last`` and summarise each bucket.

    New years take their rows out of the open-ended range and out of quarantine. Only these two are read and written
    anew; the years that the layout has stay as stored. A list of each bucket's folder makes them one layout again."""
    run, path = build_copy(spark, folder, "extend_partitions")
    extended = extend_layout(spark, path, f"{run}/extended", layout.yearly_bounds(first, last))
    rows = layout.read_listed(spark, extended, M.copy_schema())
    old = {b.label for b in layout.YEARLY[:-1]}
    stats = (F.count(F.lit(1)).alias("row_count"), F.min("consultation_date").alias("min_date"), F.max("consultation_date").alias("max_date"))
    labels = [b.label for b in layout.yearly_bounds(first, last)] + [layout.REJECTED]
    new = spark.createDataFrame([(b, b not in old | {layout.YEARLY[-1].label, layout.REJECTED}) for b in labels], "bucket string, is_new boolean")
    return new.join(rows.groupBy("bucket").agg(*stats), "bucket", "left").fillna(0, ["row_count"]).select(
        "bucket", "row_count", F.when(F.col("is_new"), F.col("row_count")).otherwise(0).alias("added"), "min_date", "max_date")


def extend_layout(spark: SparkSession, path: str, new_path: str, bounds: list[layout.Bound]) -> str:
    """Deal the open-ended and quarantined rows of the layout at ``path`` to ``bounds``; the path of the list of folders.

    Years stored at ``path`` are listed there; what held the moved rows before is not listed any more."""
    replaced = [layout.YEARLY[-1].label, layout.REJECTED]
    moving = layout.read_all(spark, path, M.copy_schema()).where(F.col("bucket").isin(replaced)).drop("bucket")
    layout.write_once(moving, f"{new_path}/rows", "consultation_date", bounds=bounds)
    kept = [b.label for b in layout.YEARLY if b.label not in replaced]
    listed = [(b, path) for b in kept] + [(b.label, f"{new_path}/rows") for b in bounds if b.label not in kept] + [(layout.REJECTED, f"{new_path}/rows")]
    spark.createDataFrame(listed, "bucket string, path string").coalesce(1).write.json(f"{new_path}/buckets")
    return f"{new_path}/buckets"
