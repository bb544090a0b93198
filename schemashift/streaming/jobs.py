"""Streaming jobs over the change feeds and the consultations table.

Each job takes ``(spark, folder)`` plus optional ``run`` (reuse a run folder to
resume from its checkpoints after a stop) and ``max_files_per_trigger`` (split
the input into several micro-batches).  With ``available_now`` the stream
processes everything present and stops, which is how a scheduler runs it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators import changes, entities
from schemashift.plans import medical as M
from schemashift.plans.copy_jobs import bucket_summary
from schemashift.session import new_run_dir
from schemashift.sources import layout
from schemashift.sources.specs import ADDRESS_CHANGES
from schemashift.sources.tables import read_table
from schemashift.streaming import feeds
from schemashift.streaming.batch_folders import read_batches
from schemashift.streaming.sources import stream_table

SYNC_FIELDS = ["changed_at", "line1", "line2", "city", "postal_code"]
ADDRESS_IMAGE_FIELDS = ["op"] + list(M.ADDRESS_IMAGE.values())


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _latest(spark: SparkSession, sink: str, key: str, cols: list[str]) -> DataFrame:
    schema = ", ".join([f"{key} bigint", "seq bigint"] + [
        f"{c} {ADDRESS_CHANGES.struct()[c].dataType.simpleString()}" for c in cols])
    return changes.latest_by_key(read_batches(spark, sink, schema), key, "seq", ["seq"] + cols)


def stream_sync_address(spark: SparkSession, folder: str, run: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Old inline addresses kept current from the address feed as a stream.

    State: the latest acting (I/U, primary) change per patient.  The final
    patients equal the batch :func:`schemashift.plans.medical.sync_address`."""
    run = run or new_run_dir(spark, "stream_sync_address")
    stream = stream_table(spark, folder, "address_changes", max_files_per_trigger=max_files_per_trigger)
    sink = f"{run}/latest_primary_change"
    feeds.latest_state_stream(stream.where(M.acting_address_change()), "patient_id", SYNC_FIELDS, sink,
                              f"{run}/_checkpoints/latest_primary_change")
    latest = _latest(spark, sink, "patient_id", SYNC_FIELDS)
    synced = M.sync_address(read_table(spark, folder, "patients"),
                            latest.withColumn("op", F.lit("U")).withColumn("is_primary", F.lit(True)))
    synced.write.mode("overwrite").parquet(f"{run}/patients")
    return spark.read.parquet(f"{run}/patients").select(
        "id", "address_line1", "address_line2", "city", "postal_code", "updated_at")


def stream_merge_address_changes(spark: SparkSession, folder: str, run: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Addresses upserted from the feed as a stream; state is the latest change
    per address, so a change arriving after a higher seq has no effect."""
    run = run or new_run_dir(spark, "stream_merge_address_changes")
    base_path = f"{run}/addresses_extracted"
    if not _exists(spark, base_path):
        addresses, _ = M.extract_addresses(read_table(spark, folder, "patients"))
        addresses.write.parquet(base_path)
    stream = stream_table(spark, folder, "address_changes", max_files_per_trigger=max_files_per_trigger)
    sink = f"{run}/latest_address_change"
    feeds.latest_state_stream(stream, "address_id", ADDRESS_IMAGE_FIELDS, sink,
                              f"{run}/_checkpoints/latest_address_change")
    latest = _latest(spark, sink, "address_id", ADDRESS_IMAGE_FIELDS)
    merged = M.merge_addresses(spark.read.parquet(base_path), latest)
    merged.write.mode("overwrite").parquet(f"{run}/addresses")
    return spark.read.parquet(f"{run}/addresses").select(
        "address_id", "patient_id", "address_type", "line1", "city", "is_primary", "last_seq")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _fixed_doctors(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The doctor dimension for the whole run, built once from consultations."""
    path = f"{run}/doctors"
    if not _exists(spark, path):
        cons = read_table(spark, folder, "consultations")
        M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def stream_sync_doctor_name(spark: SparkSession, folder: str, run: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consultation changes with names rewritten from doctor_id, appended to a
    sink once per seq; unknown doctor ids are flagged and quarantined."""
    run = run or new_run_dir(spark, "stream_sync_doctor_name")
    doctors = _fixed_doctors(spark, folder, run)
    labels = doctors.select("id", "first_name", "last_name")
    stream = stream_table(spark, folder, "consultation_changes", max_files_per_trigger=max_files_per_trigger)
    sink, quarantine = f"{run}/consultation_changes_enriched", f"{run}/quarantine/consultation_changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = changes.enrich_from_dimension(batch, labels, "doctor_id", "id", M.doctor_label(True),
                                            "doctor_name")
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        written = spark.read.parquet(f"{sink}/batch_id={batch_id}")
        written.where("rejected").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    feeds.per_batch_stream(stream.dropDuplicates(["seq"]), handle, f"{run}/_checkpoints/enriched")
    res = _read_or_empty(spark, sink, "seq bigint, doctor_id bigint, doctor_name string, rejected boolean")
    return res.select("seq", "doctor_id", "doctor_name", "rejected")


def stream_partitioned_copy(spark: SparkSession, folder: str, run: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consultations copied into yearly partitions as they arrive, each once; a later run reads new files only.

    A new spelling shifts the ids of the doctor dimension, so stored rows keep their spelling and a dictionary
    gives it the final id. After each run the dictionary is made anew from the distinct spellings, and no stored row is written again."""
    run = run or new_run_dir(spark, "stream_partitioned_copy")
    stream = stream_table(spark, folder, "consultations", max_files_per_trigger=max_files_per_trigger)
    copy, names = f"{run}/{M.COPY}", f"{run}/spellings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.coalesce(layout.route_expr(F.col("consultation_date"), layout.YEARLY), F.lit(layout.REJECTED))
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{copy}/batch_id={batch_id}")
        stored = spark.read.schema("doctor_name string").parquet(f"{copy}/batch_id={batch_id}")
        stored.distinct().write.mode("overwrite").parquet(f"{names}/batch_id={batch_id}")

    feeds.per_batch_stream(stream.dropDuplicates(["id"]), handle, f"{run}/_checkpoints/copy")
    spelt = _read_or_empty(spark, names, "doctor_name string").select("doctor_name").distinct()
    dictionary = new_run_dir(spark, "doctor_dictionary")
    M.build_doctors(spelt, "2000-01-01 00:00:00").write.parquet(f"{dictionary}/doctors")
    M.doctor_crosswalk(spelt, spark.read.parquet(f"{dictionary}/doctors")).write.parquet(f"{dictionary}/crosswalk")
    schema = f"{stream.schema.toDDL()}, batch_id long, bucket string"
    rows = spark.read.schema(schema).parquet(copy) if _exists(spark, copy) else spark.createDataFrame([], schema)
    linked = entities.apply_crosswalk(rows, "doctor_name", spark.read.parquet(f"{dictionary}/crosswalk"), "doctor_id")
    rejected = F.col("bucket") == layout.REJECTED
    return bucket_summary(spark, linked.where(~rejected), linked.where(rejected).drop("bucket"))


def stream_sync_drift(spark: SparkSession, folder: str, run: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Address drift (evolution A) recorded after every micro-batch of the address feed; the result is the last record.

    The drift before any change is counted once. After that a batch can only change patients that it names
    and those whose addresses it changes: these are compared with and without it, and the difference is added."""
    run = run or new_run_dir(spark, "stream_sync_drift")
    seen, record = f"{run}/changes_seen", f"{run}/drift_by_batch"
    patients = read_table(spark, folder, "patients")
    if not _exists(spark, f"{run}/addresses/_SUCCESS"):
        M.extract_addresses(patients)[0].write.mode("overwrite").parquet(f"{run}/addresses")
    addresses = spark.read.parquet(f"{run}/addresses")
    no_changes = spark.createDataFrame([], ADDRESS_CHANGES.struct())

    def drifting(people: DataFrame, owned: DataFrame, changes_of: DataFrame) -> int:
        return M.address_drift(M.sync_address(people, changes_of), M.merge_addresses(owned, changes_of)).count()

    def put(batch_id: int, n: int) -> None:
        spark.createDataFrame([("A", n, n == 0, batch_id)], "evolution string, drift_rows long, passed boolean, batch long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{record}/batch_id={batch_id}")

    if not _exists(spark, f"{record}/batch_id=-1/_SUCCESS"):
        put(-1, drifting(patients, addresses, no_changes))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        so_far = spark.read.schema(f"{ADDRESS_CHANGES.struct().toDDL()}, batch_id long").parquet(seen).where(F.col("batch_id") <= batch_id)
        new = so_far.where(F.col("batch_id") == batch_id)
        touched = new.select("address_id").distinct()
        owners = addresses.join(touched, F.col("id") == F.col("address_id"), "left_semi").select("patient_id").unionByName(
            so_far.join(touched, "address_id", "left_semi").select("patient_id")).unionByName(new.select("patient_id")).distinct()
        owners.write.mode("overwrite").parquet(f"{run}/affected/batch_id={batch_id}")
        owners = spark.read.schema("patient_id long").parquet(f"{run}/affected/batch_id={batch_id}")
        held = addresses.join(owners, "patient_id", "left_semi").select(F.col("id").alias("address_id")).unionByName(
            so_far.join(owners, "patient_id", "left_semi").select("address_id")).distinct()
        people = patients.join(owners, F.col("id") == F.col("patient_id"), "left_semi")
        owned = addresses.join(held, F.col("id") == F.col("address_id"), "left_semi")
        own_changes = so_far.join(held, "address_id", "left_semi")
        before = own_changes.where(F.col("batch_id") < batch_id)
        last = spark.read.parquet(record).where(F.col("batch") < batch_id).agg(F.max_by("drift_rows", "batch")).first()[0]
        put(batch_id, last + drifting(people, owned, own_changes.drop("batch_id")) - drifting(people, owned, before.drop("batch_id")))

    feeds.per_batch_stream(stream_table(spark, folder, "address_changes", max_files_per_trigger=max_files_per_trigger), handle,
                           f"{run}/_checkpoints/drift")
    rows = spark.read.parquet(record)
    last = rows.agg(F.max("batch").alias("_last"))
    return rows.join(last, rows["batch"] == last["_last"]).select("evolution", "drift_rows", "passed")
