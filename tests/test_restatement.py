import pytest
from pyspark.sql import functions as F

from tests.test_jobs import _set
from tidelake.plans import gold as G
from tidelake.plans import jobs as J
from tidelake.plans import restatement as T
from tidelake.plans.retail import INVENTORY, SALES

DAYS = J.window_dates("2025-06-12", 4)
WINDOWS = {"sales": 2, "inventory": 1}


@pytest.fixture(scope="module")
def records(spark, sf01):
    """A few batch dates with their late records, and made-up late corrections that arrive one to three days later."""
    found = {}
    for name, spec in T.RESTATED.items():
        own = T.arrivals(spark, sf01, spec).where(F.col("batch_date").isin(DAYS))
        price = "amount" if name == "sales" else "unit_cost"
        late = own.where("record_id % 4 = 1").withColumns({
            "record_id": F.col("record_id") + 10**12, price: F.col(price) * 2, "is_late": F.lit(True),
            "landed_on": F.date_add("batch_date", (1 + F.col("record_id") % 3).cast("int")).cast("string")})
        found[name] = own.unionByName(late)
    return found


def _stored(spark, lake):
    facts = J.read_or_empty(spark, lake.gold("fact_orders"), J.FACT_DDL).select(*G.FACT_COLUMNS)
    return [_set(J.read_silver(spark, lake, "sales")), _set(J.read_silver(spark, lake, "inventory")), _set(facts)]


def test_replay_agrees_with_runs_day_by_day(spark, records, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    for day in [*DAYS, J.window_dates("2025-06-13", 1)[0]]:
        before = _stored(spark, lake)[2]
        T.run_restatement(spark, lake, records, WINDOWS, day)
        first_open = J.window_dates(day, WINDOWS["sales"])[0]
        after = _stored(spark, lake)
        assert [r for r in before if r[-1] < first_open] == [r for r in after[2] if r[-1] < first_open]
    T.run_restatement(spark, lake, records, WINDOWS, day)
    assert _stored(spark, lake) == after

    versions = {n: T.both_versions(records[n], s, WINDOWS[n]).withColumn("dq_flags", F.col("_all_flags")) for n, s in T.RESTATED.items()}
    sales, stock = (versions[s.name].select(*s.silver_cols, "dq_flags", "restated", "rebuilt") for s in (SALES, INVENTORY))
    restated = [df.where("restated").drop("restated", "rebuilt") for df in (sales, stock)]
    assert [*map(_set, restated), _set(G.fact_rows(restated[0]))] == after
    assert sales.where("restated != rebuilt").count() > 0 and stock.where("restated != rebuilt").count() > 0


def test_a_window_without_records_ends_empty(spark, records, tmp_path):
    lake = J.Lake(str(tmp_path / "lake"))
    T.run_restatement(spark, lake, records, WINDOWS, DAYS[1])
    assert all(_stored(spark, lake))
    T.run_restatement(spark, lake, {n: df.limit(0) for n, df in records.items()}, WINDOWS, DAYS[1])
    silver, stock, facts = _stored(spark, lake)
    assert not silver and not facts and {r[-2] for r in stock} <= set(DAYS[:1])


def test_dates_that_landed_in_time_do_not_differ(spark, sf01):
    windows = T.restatement_windows(spark.read.parquet(f"{sf01}/source_catalog.parquet"))
    missed = set()
    for name, spec in T.RESTATED.items():
        late = T.arrivals(spark, sf01, spec).where(F.datediff(F.to_date("landed_on"), F.to_date("batch_date")) >= windows[name])
        missed |= {(name, r[0]) for r in late.select("batch_date").distinct().collect()}
    differing = T.restatement_replay(spark, sf01).where("differing_rows > 0").collect()
    assert differing and {({"silver_inventory": "inventory"}.get(r["table_name"], "sales"), r["batch_date"]) for r in differing} <= missed
