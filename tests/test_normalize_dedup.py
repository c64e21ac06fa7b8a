import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.functions.time import iso_timestamp
from tidelake.operators.dedup import desc_nulls_last, latest_per_key
from tidelake.operators.normalize import map_values, normalize_columns


def test_iso_timestamp_forms(spark):
    cases = {
        "2025-01-01": dt.datetime(2025, 1, 1),
        "2025-01-01T10:11:12": dt.datetime(2025, 1, 1, 10, 11, 12),
        "2025-01-01T10:11:12Z": dt.datetime(2025, 1, 1, 10, 11, 12),
        "2025-01-01 10:11:12": dt.datetime(2025, 1, 1, 10, 11, 12),
        "2025-01-01T10:11:12+02:00": dt.datetime(2025, 1, 1, 8, 11, 12),
        "2025-01-01T10:11:12.5-01:30": dt.datetime(2025, 1, 1, 11, 41, 12, 500000),
        "01/02/2025": None, "not-a-date": None, "": None, "bad-ts": None, "2025": None,
        "2025-1-5": None, "2025-02-30": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", iso_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_trim_only_spaces_and_idempotent(spark):
    # made-up ids with tabs and non-breaking spaces
    df = spark.createDataFrame([(" a ", "\tb", "c ", " SHIPPED ", "2025-01-01")],
                               "x string, y string, z string, status string, t string")
    once = normalize_columns(df, ["x", "y", "z", "status"], ["status"], ["t"])
    twice = normalize_columns(once, ["x", "y", "z", "status"], ["status"], ["t"])
    r = once.first()
    assert (r["x"], r["y"], r["z"], r["status"]) == ("a", "\tb", "c ", "shipped")
    assert once.collect() == twice.collect()


def test_map_values(spark):
    df = spark.createDataFrame([("confirmed",), ("pending",), (None,), ("on-hold",)], "s string")
    m = {"confirmed": "processing", "on-hold": "pending"}
    got = [r[0] for r in df.select(map_values("s", m)).collect()]
    assert got == ["processing", "pending", None, "pending"]
    twice = [r[0] for r in df.select(map_values(map_values("s", m), m)).collect()]
    assert twice == got


def _dedup(df):
    order = [*desc_nulls_last("ingested_at"), F.col("record_id")]
    return latest_per_key(df, ["k"], order, "versions")


def test_latest_wins_nulls_last_and_tiebreak(spark):
    rows = [(1, "a", 1), (2, "a", 2), (3, "b", None), (4, "b", 1), (5, "c", 7), (6, "c", 7),
            (7, None, 1), (8, None, 2)]
    df = spark.createDataFrame(rows, "record_id long, k string, ingested_at int")
    got = {r["k"]: (r["record_id"], r["versions"]) for r in _dedup(df).collect()}
    assert got == {"a": (2, 2), "b": (4, 2), "c": (6, 2), None: (8, 2)}


def test_hot_key_is_combined_map_side(spark):
    # one key holding most rows; the aggregation must combine before the shuffle
    df = spark.range(0, 20000).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        (F.col("id") % 97).cast("int").alias("ingested_at"))
    out = _dedup(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan or "partial_" in plan
    hot = out.where("k = 'hot'").first()
    assert hot["versions"] == 16000
    assert hot["ingested_at"] == 96
    # without a count, the window is limited to one row per key before the exchange
    top = latest_per_key(df, ["k"], [*desc_nulls_last("ingested_at"), F.col("record_id")])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.where("k = 'hot'").first()["record_id"] == hot["record_id"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(0, 5))), max_size=30))
def test_dedup_matches_brute_force(spark, rows):
    data = [(i, k, t) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "record_id long, k string, ingested_at int")
    got = {r["k"]: r["record_id"] for r in _dedup(df).collect()}
    want = {}
    for i, k, t in data:
        key = (t is not None, t if t is not None else 0, i)
        if k not in want or key > want[k][0]:
            want[k] = (key, i)
    assert got == {k: v[1] for k, v in want.items()}
    again = {r["k"]: r["record_id"] for r in _dedup(_dedup(df).drop("versions")).collect()}
    assert again == got
