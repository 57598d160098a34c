"""Vendor price spread against exact prices: counts and extremes exact,
quantiles an actual price of rank within 1% of the exact rank."""

from __future__ import annotations

import math

import pytest

from classfund.plans import jobs

from .conftest import data_root, duck_rows


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_vendor_price_spread(spark, data_set):
    root = data_root(data_set)
    got = {r.resource_vendor_name: r for r in jobs.vendor_price_spread(spark, root).collect()}
    _, exact = duck_rows(root, """
        SELECT resource_vendor_name, list(resource_unit_price) FROM resources
        WHERE resource_vendor_name IS NOT NULL AND resource_unit_price IS NOT NULL GROUP BY 1""")
    assert set(got) == {v for v, _ in exact}
    for vendor, prices in exact:
        prices = sorted(prices)
        r = got[vendor]
        assert (r.priced_lines, r.min_price, r.max_price) == (len(prices), prices[0], prices[-1])
        for q, v in [(0.5, r.p50_price), (0.9, r.p90_price)]:
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(prices))) for k in ranks) <= 0.01 * len(prices) + 1


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_price_outliers_follow_the_vendor_median(spark, data_set):
    root = data_root(data_set)
    flagged = jobs.resource_price_outliers(spark, root, factor=3.0).collect()
    _, lines = duck_rows(root, """
        SELECT resource_vendor_name, resource_unit_price FROM resources
        WHERE resource_vendor_name IS NOT NULL AND resource_unit_price IS NOT NULL""")
    prices = {}
    for vendor, price in lines:
        prices.setdefault(vendor, []).append(price)
    # The median is approximate: any price whose rank is within 1% of the exact rank.
    bounds = {}
    for vendor, values in prices.items():
        values.sort()
        n, mid = len(values), math.ceil(0.5 * len(values))
        slack = math.floor(0.01 * n) + 1
        bounds[vendor] = (values[max(mid - slack, 1) - 1], values[min(mid + slack, n) - 1])
    counts = {}
    for r in flagged:
        low, high = bounds[r.resource_vendor_name]
        assert low <= r.vendor_median <= high and r.resource_unit_price > 3 * r.vendor_median
        counts[r.resource_vendor_name] = counts.get(r.resource_vendor_name, 0) + 1
    for vendor, values in prices.items():
        low, high = bounds[vendor]
        surely = sum(p > 3 * high for p in values)
        possibly = sum(p > 3 * low for p in values)
        assert surely <= counts.get(vendor, 0) <= possibly
