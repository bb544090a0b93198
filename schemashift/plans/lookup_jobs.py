"""Point lookups in the yearly copy by patient, doctor or day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.plans import medical as M
from schemashift.plans.phase_jobs import reopen
from schemashift.sources import clustering


def _most_frequent(rows: DataFrame, value: Column):
    top = rows.where(value.isNotNull()).groupBy(value.alias("v")).count().orderBy(F.desc("count"), "v").limit(1).collect()
    return top[0]["v"] if top else None


def lookup_by_any_key(spark: SparkSession, folder: str, patient_id: int | None = None, doctor_id: int | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Consultations of one patient, of one doctor, of one day, and of that doctor on that day.

    All four read the same layout. What is not given is the value with the most consultations."""
    run, _, v2 = reopen(spark, folder, "lookup_by_any_key")
    visits = v2.read(spark, M.COPY).drop("bucket")
    path = f"{run}/consultations_by_any_key"
    clustering.write_by_any(visits, path, ("patient_id", "doctor_id", "consultation_date"))
    patient_id = _most_frequent(visits, F.col("patient_id")) if patient_id is None else patient_id
    doctor_id = _most_frequent(visits, F.col("doctor_id")) if doctor_id is None else doctor_id
    day = day or _most_frequent(visits, F.to_date("consultation_date")) or dt.date(1, 1, 1)
    morning = dt.datetime.combine(day, dt.time())
    in_day = tuple(F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (morning, morning + dt.timedelta(days=1, microseconds=-1)))
    lookups = {"patient": {"patient_id": (patient_id,) * 2}, "doctor": {"doctor_id": (doctor_id,) * 2}, "day": {"consultation_date": in_day},
               "doctor_day": {"doctor_id": (doctor_id,) * 2, "consultation_date": in_day}}
    return reduce(DataFrame.unionByName, (
        clustering.lookup(spark, path, **ranges).select(F.lit(name).alias("lookup"), "id", "patient_id", "doctor_id", "consultation_date")
        for name, ranges in lookups.items()))
