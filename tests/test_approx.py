"""The distinct-customer estimate stays within 5 percent of the exact count."""

from pyspark.sql import functions as F

from monthstar.plans import queries
from monthstar.plans.warehouse import Warehouse


def test_estimate_within_bound(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    est = {r.country: (r.customers_estimate, r.row_count)
           for r in queries.approx_distinct_subscribers_by_country(spark, folder).collect()}
    staged = Warehouse.from_folder(spark, folder).staged_customer
    exact = {r.country: (r.n, r.rows) for r in staged.groupBy("country").agg(
        F.countDistinct("customer_id").alias("n"), F.count("*").alias("rows")).collect()}
    assert set(est) == set(exact)
    for country, (n, rows) in exact.items():
        assert abs(est[country][0] - n) <= 0.05 * n, country
        assert est[country][1] == rows
