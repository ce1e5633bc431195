"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from logtide.plans import access
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_unique_visitor_estimates_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = {(r.day, r.course_id): r.visitors for r in access.daily_unique_visitors(spark, d).collect()}
    est = {(r.day, r.course_id): r.visitors_estimate
           for r in access.approx_daily_unique_visitors(spark, d).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ip_click_quantiles_within_one_percent_rank(spark, folder):
    from pyspark.sql import functions as F

    from logtide.operators import access_log as al

    d = data_dir(folder)
    clicks = al.parse_access_logs(spark.read.parquet(f"{d}/access_log.parquet"), ["day", "ip"])
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n")).collect()
    lists: dict[str, list[int]] = {}
    for r in per_ip:
        lists.setdefault(r.day, []).append(r.n)
    for row in access.approx_ip_click_quantiles(spark, d).collect():
        values = sorted(lists[row.day])
        n = len(values)
        assert row.addresses == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.median_clicks), (0.99, row.p99_clicks)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= slack for rank in ranks), (row.day, q)


def test_an_empty_address_is_a_visitor(spark):
    from logtide.operators.clicks import approx_daily_unique_visitors

    clicks = spark.createDataFrame([("20240301", 7, ip) for ip in ("", "a", "b", "a")], "day string, course_id int, ip string")
    assert round(approx_daily_unique_visitors(clicks).first().visitors_estimate) == 3
