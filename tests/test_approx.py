from tidelake.plans import gold_tables


def test_approx_distinct_customers_within_stated_error(spark, sf01):
    approx = {r["order_date"]: r["approx_customers"]
              for r in gold_tables.approx_daily_distinct_customers(spark, sf01).collect()}
    exact = {r["order_date"]: r["distinct_customers"]
             for r in gold_tables.daily_revenue_summary(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert abs(approx[d] - n) <= 2, (d, n, approx[d])
        else:
            assert abs(approx[d] - n) <= 0.05 * n, (d, n, approx[d])
