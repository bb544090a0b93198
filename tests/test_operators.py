"""Operators on small rows built by the tests, odd rows included."""

import datetime as dt
import hashlib
import hmac
import random
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from schemashift.functions.crypto import hmac_pads
from schemashift.functions.tokens import make_token_key
from schemashift.operators import changes, entities, ids, quality
from schemashift.operators.protect import blind_index, decrypt_column, encrypt_column
from schemashift.plans import medical as M
from schemashift.sources import conform as C
from schemashift.sources import layout


def test_dense_ids_follow_order_without_gaps(spark):
    rows = [(k, f"n{k % 7}") for k in random.Random(3).sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k long, name string").repartition(7)
    out = ids.assign_dense_ids(df, ["name", "k"], "id", start=41).collect()
    got = sorted((r["id"], r["name"], r["k"]) for r in out)
    expected = sorted((n, k) for k, n in rows)
    assert [g[0] for g in got] == list(range(42, 42 + len(rows)))
    assert [(g[1], g[2]) for g in got] == expected


def test_dense_ids_empty_table(spark):
    df = spark.createDataFrame([], "k long")
    assert ids.assign_dense_ids(df, ["k"], "id").count() == 0


def _brute_link(texts, labels):
    best = {}
    for t in texts:
        hits = [i for s, i in labels if s and s in t]
        best[t] = min(hits) if hits else None
    return best


def test_substring_crosswalk_matches_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "AB%_\\ É"
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(300)})
    labels = {}
    for i in range(1, 120):
        s = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5)))
        labels.setdefault(s, i)
    t_df = spark.createDataFrame([(t,) for t in texts], "_t string")
    l_df = spark.createDataFrame(list(labels.items()), "_s string, _id long")
    got = {r["_t"]: r["_id"] for r in entities.substring_crosswalk(t_df, l_df).collect()}
    want = {t: i for t, i in _brute_link(texts, list(labels.items())).items() if i is not None}
    assert got == want


def test_link_doctors_rules(spark):
    # Practitioner spellings made up for the test, with odd ones.
    names = ["Dr Jean Martin", "Dr MARTIN", "dr martinez", " Dr. Dubois ", "Dubois Claire", "Petit Anne",
             "", "   ", "100% Garnier", "back\\slash", None, "Dr Strauß"]
    cons = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)] + [(1, names[0])],
                                 "id long, doctor_name string")
    doctors = M.build_doctors(cons, dt.datetime(2026, 1, 1))
    dims = {r["id"]: r for r in doctors.collect()}
    assert len(dims) == len([n for n in set(names) if n is not None])
    by_orig = {r["original_name"]: r for r in dims.values()}
    assert by_orig["Dr Jean Martin"]["first_name"] == "Jean"
    assert by_orig["Dubois Claire"]["first_name"] == "Claire"
    assert by_orig["dr martinez"]["last_name"] == "Martin"
    assert by_orig["Dr Strauß"]["last_name"] == "DR STRAUSS"
    assert by_orig["Dr Jean Martin"]["rpps_number"] == f"{by_orig['Dr Jean Martin']['id']:011d}"
    linked = {r["id"]: r["doctor_id"] for r in M.link_doctors(M.distinct_consultations(cons), doctors).collect()}
    labels = [(r["last_name"].strip(" ").upper(), i) for i, r in dims.items()]
    brute = _brute_link([(n.strip(" ").upper() if n is not None else None) for n in names if n is not None], labels)
    for i, n in enumerate(names):
        want = None if n is None else brute[n.strip(" ").upper()]
        assert linked[i + 1] == want, n
    assert len(linked) == len(names)


def test_resolve_entities_merges_subsets(spark):
    # Practitioner spellings made up for the test.
    names = ["Dr Jean Martin", "MARTIN Jean", "Dr Martin", "Dr. Dubois", "Dubois Claire", "Dr Petit Anne",
             "Docteur Hélène Petit", "Petit", "Dr", "Dr Martinez"]
    cons = spark.createDataFrame([(n,) for n in names], "doctor_name string")
    out = {r["doctor_name"]: (r["entity_key"], r["ambiguous"]) for r in M.resolve_doctors(cons).collect()}
    assert out["Dr Martin"] == ("JEAN MARTIN", False)
    assert out["MARTIN Jean"] == ("JEAN MARTIN", False)
    assert out["Dr. Dubois"] == ("CLAIRE DUBOIS", False)
    assert out["Petit"] == ("PETIT", True)
    assert out["Docteur Hélène Petit"] == ("HELENE PETIT", False)
    assert out["Dr"] == (None, False)
    assert out["Dr Martinez"] == ("MARTINEZ", False)


def test_token_key_folds_accents_and_titles():
    key = make_token_key(["DR", "PR", "DOCTEUR"])
    assert key("Dr. Hélène  d'Arc-Évêque") == ["ARC", "D", "EVEQUE", "HELENE"]
    assert key("Pr Straße") == ["STRASSE"]
    assert key("  ") == []


def test_conform_first_failing_rule(spark):
    df = spark.createDataFrame([(1, None, "x" * 101), (2, "F", "x" * 101), (3, "M", "ok"), (4, "f", "ok")],
                               "id long, gender string, name string")
    rules = C.null_rules(["gender"]) + [C.domain_rule("gender", ("M", "F"))] + C.length_rules([("name", 100)])
    got = {r["id"]: (r["status"], r["reason"]) for r in C.with_status(df, rules).collect()}
    assert got == {1: ("rejected", "null:gender"), 2: ("rejected", "length:name"), 3: ("ok", None),
                   4: ("rejected", "domain:gender")}


def test_duplicate_ssn_only_among_eligible_rows(spark):
    rows = [(1, "A", None), (2, "A", None), (3, "A", "x"), (4, "B", "x"), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, ssn string, early string")
    out = C.flag_later_duplicates(df, "ssn", "id", F.col("early").isNull(), "dup")
    got = {r["id"]: r["dup"] for r in out.collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_range_route_edges(spark):
    vals = ["2020-12-31 23:59:59", "2021-01-01 00:00:00", "2022-01-01 00:00:00", "2025-12-31 23:59:59.999999",
            "2026-01-01 00:00:00", "2031-05-01 00:00:00"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, d string") \
        .withColumn("d", F.col("d").cast("timestamp_ntz"))
    got = [r["b"] for r in df.select(layout.route_expr(F.col("d"), layout.YEARLY).alias("b")).orderBy("d").collect()]
    assert got == [None, "2021", "2022", "2025", "future", "future"]
    assert layout.overlapping(layout.YEARLY, "2024-01-01 00:00:00", "2025-01-01 00:00:00") == ["2024"]
    assert layout.overlapping(layout.YEARLY, "2025-06-01 00:00:00", "2027-01-01 00:00:00") == ["2025", "future"]


def test_pruned_read_uses_partition_filters(spark, tmp_path):
    schema = "id long, consultation_date timestamp_ntz, fee_amount decimal(10,2)"
    df = spark.createDataFrame([(1, dt.datetime(2021, 3, 1), Decimal("1.00")),
                                (2, dt.datetime(2024, 1, 1), Decimal("2.00")),
                                (3, dt.datetime(2025, 1, 1), Decimal("3.00")),
                                (4, dt.datetime(2020, 1, 1), Decimal("4.00"))], schema)
    path = str(tmp_path / "copy")
    rejects = layout.write_ranges(df, path, "consultation_date")
    assert [r["id"] for r in rejects.collect()] == [4]
    st = df.schema
    got = layout.read_range(spark, path, st, "consultation_date", "2024-01-01 00:00:00", "2025-01-01 00:00:00")
    assert [r["id"] for r in got.collect()] == [2]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024" in plan
    inv = {r["bucket"]: (r["row_count"], r["file_count"]) for r in
           layout.partition_stats(spark, path, st).collect()}
    assert inv["2022"] == (0, 0) and inv["2024"][0] == 1 and set(inv) == {b.label for b in layout.YEARLY}


ADDR_SCHEMA = ("seq long, op string, changed_at timestamp_ntz, address_id long, patient_id long, address_type string,"
               " line1 string, line2 string, city string, postal_code string, country string, is_primary boolean")


def _change(seq, op, pid, line1, line2, primary, aid=100, day=1):
    return (seq, op, dt.datetime(2025, 6, day), aid, pid, "HOME", line1, line2, "C", "P", "France", primary)


def test_sync_address_latest_acting_change_wins(spark):
    # Addresses and changes made up for the test.
    patients = spark.createDataFrame(
        [(1, "old", "apt", "C0", "P0", dt.datetime(2020, 1, 1)), (2, "keep", None, None, None, dt.datetime(2020, 1, 1))],
        "id long, address_line1 string, address_line2 string, city string, postal_code string, updated_at timestamp_ntz")
    feed = spark.createDataFrame([
        _change(10, "U", 1, "new", None, True, day=9),      # late clock but highest acting seq
        _change(5, "I", 1, "older", "x", True, day=20),
        _change(10, "U", 1, "new", None, True, day=9),      # redelivered copy
        _change(12, "U", 1, "demoted", "y", False),        # demotion does nothing
        _change(13, "D", 1, "deleted", "z", True),         # delete does nothing
        _change(20, "U", 99, "ghost", None, True),         # unknown patient
    ], ADDR_SCHEMA)
    out = {r["id"]: r for r in M.sync_address(patients, feed).collect()}
    assert (out[1]["address_line1"], out[1]["address_line2"], out[1]["updated_at"]) == \
        ("new", None, dt.datetime(2025, 6, 9))
    assert out[2]["address_line1"] == "keep" and out[2]["updated_at"] == dt.datetime(2020, 1, 1)
    assert len(out) == 2


def test_merge_upsert_delete_insert_update(spark):
    base = spark.createDataFrame([(1, 7, "HOME", "a", None, "c", "p", "France", True, dt.datetime(2020, 1, 1)),
                                  (2, 8, "HOME", "b", None, "c", "p", "France", True, dt.datetime(2020, 1, 1))],
                                 "id long, patient_id long, address_type string, line1 string, line2 string, "
                                 "city string, postal_code string, country string, is_primary boolean, "
                                 "created_at timestamp_ntz")
    feed = spark.createDataFrame([_change(5, "U", 7, "a2", None, False, aid=1), _change(3, "D", 7, "x", None, True, aid=1),
                                  _change(6, "D", 8, "x", None, True, aid=2), _change(7, "I", 9, "n", None, True, aid=50),
                                  _change(4, "I", 9, "m", None, True, aid=50)], ADDR_SCHEMA)
    got = {r["address_id"]: (r["line1"], r["is_primary"], r["last_seq"]) for r in M.merge_addresses(base, feed).collect()}
    assert got == {1: ("a2", False, 5), 50: ("n", True, 7)}
    per = {r["patient_id"]: r["status"] for r in
           quality.one_flagged_per_parent(M.merge_addresses(base, feed), "patient_id", "is_primary").collect()}
    assert per == {7: "none", 9: "ok"}


def test_encryption_round_trip_and_wrong_key(spark):
    # Keys and national numbers made up for the test.
    key, wrong = bytes(range(32)), bytes(32)
    df = spark.createDataFrame([(1, "123"), (2, "123"), (3, None)], "id long, ssn string")
    enc = encrypt_column(df, "ssn", "ssn_encrypted", key).cache()
    rows = {r["id"]: r for r in decrypt_column(decrypt_column(enc, "ssn_encrypted", "ok", key),
                                               "ssn_encrypted", "bad", wrong).collect()}
    assert rows[1]["ok"] == "123" and rows[1]["bad"] is None and rows[3]["ssn_encrypted"] is None
    assert rows[1]["ssn_encrypted"] != rows[2]["ssn_encrypted"]
    again = encrypt_column(enc, "ssn", "ssn_encrypted", wrong).collect()
    assert {r["id"]: r["ssn_encrypted"] for r in again} == {i: r["ssn_encrypted"] for i, r in rows.items()}
    plan = enc._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower()


def test_hmac_token_matches_standard_hmac(spark):
    # A key made up for the test.
    key = b"index-key-for-test"
    df = spark.createDataFrame([("123",), ("é",), (None,)], "s string")
    got = [r[0] for r in blind_index(df, "s", "t", key).select("t").collect()]
    want = [hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in ("123", "é")] + [None]
    assert got == want


def test_reconcile_null_safe(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", None)], "id long, p string, q string")
    after = spark.createDataFrame([(1, "a", None), (2, "b", "y"), (4, "d", None)], "id long, p string, q string")
    got = {r["id"]: (r["status"], r["changed_columns"]) for r in quality.reconcile(before, after, "id", ["p", "q"]).collect()}
    assert got == {2: ("changed", ["q"]), 3: ("missing", []), 4: ("extra", [])}


def test_orphans_counts_rows_and_keys(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (5,)], "k long")
    parent = spark.createDataFrame([(2,), (3,)], "id long")
    r = quality.orphans(child, "k", parent, "id", "c.k").first()
    assert (r["orphan_rows"], r["orphan_keys"], r["passed"]) == (3, 2, False)


def test_profile_renders_values(spark):
    df = spark.createDataFrame([(1, Decimal("2.50"), True, dt.datetime(2021, 1, 1, 0, 0, 0, 500000), "b"),
                                (None, Decimal("-1.00"), False, dt.datetime(2021, 1, 2), "a")],
                               "i long, d decimal(10,2), b boolean, t timestamp_ntz, s string")
    got = {r["column_name"]: r for r in quality.profile(df).collect()}
    assert (got["i"]["null_count"], got["i"]["min_value"]) == (1, "1")
    assert (got["d"]["min_value"], got["d"]["max_value"]) == ("-1.00", "2.50")
    assert (got["b"]["min_value"], got["b"]["max_value"]) == ("false", "true")
    assert got["t"]["min_value"] == "2021-01-01 00:00:00.5" and got["t"]["max_value"] == "2021-01-02 00:00:00"


def test_latest_by_key_absorbs_copies(spark):
    feed = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 3, "b"), (2, 1, "c")], "k long, seq long, v string")
    got = {r["k"]: r["v"] for r in changes.latest_by_key(feed, "k").collect()}
    assert got == {1: "a", 2: "c"}


def test_results_ignore_input_partitioning(spark):
    # Spellings made up for the test.
    rows = [(i, n) for i, n in enumerate(["Dr Martin", "MARTIN Jean", "Dubois", "dr petit", "Zoé", "", None] * 30)]
    base = spark.createDataFrame(rows, "id long, doctor_name string")
    outs = []
    for parts in (1, 5, 13):
        cons = base.repartition(parts)
        doctors = M.build_doctors(cons, dt.datetime(2026, 1, 1))
        linked = M.link_doctors(cons, doctors)
        outs.append((sorted(tuple(r) for r in doctors.select("id", "original_name").collect()),
                     sorted(tuple(r) for r in linked.select("id", "doctor_id").collect())))
    assert outs[0] == outs[1] == outs[2]


def test_keys_stay_out_of_plans_and_event_logs(tmp_path):
    # A session of its own, as the event log is set when a session starts; the key is made up for the test.
    script = """
import sys
from pyspark.sql import SparkSession
from schemashift.functions.crypto import hmac_pads
from schemashift.operators.protect import blind_index, decrypt_column, encrypt_column
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.dir", sys.argv[1]).getOrCreate())
key = b"0123456789-made-up-for-the-test."
df = spark.range(3).selectExpr("cast(id as string) ssn")
out = blind_index(decrypt_column(encrypt_column(df, "ssn", "enc", key), "enc", "back", key), "ssn", "token", key)
assert all(r["back"] == r["ssn"] for r in out.collect())
print(out._jdf.queryExecution().toString())
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], capture_output=True, text=True,
                          cwd=Path(__file__).parents[1], check=True)
    seen = (done.stdout + "".join(p.read_text() for p in tmp_path.rglob("*") if p.is_file())).lower()
    key = b"0123456789-made-up-for-the-test."
    assert "aes_encrypt" in seen or "aesencrypt" in seen
    for secret in (key, *hmac_pads(key)):
        assert secret.hex() not in seen and secret.decode("latin-1").lower() not in seen
