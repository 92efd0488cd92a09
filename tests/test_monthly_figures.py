"""Sales by valid member, earned premium and places nearby, on small rows against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from warehouse_kit.operators.nearby import count_nearby
from warehouse_kit.plans import premium, product

VERSIONS = "version string, leaflkp long, prod_cd string, l1_label string, l2_label string, l3_label string, leaf_label string, iscurrent int"


def test_sales_take_the_member_valid_on_their_date(spark):
    def member(version, key, code, label, current=1):
        return (version, key, code, "L1", None, None, label, current)

    versions = [
        member("v201801", 1, "A", "first"), member("v201803", 1, "A", "renamed"), member("v201803", 1, "A", "renamed"),
        member("v201803", 9, "A", "retired", 0), member("v201803", 2, "B", "new"), member("v201805", 3, "B", "next"),
        member("v201805", 2, "B", "new"),
    ]
    sales = [
        (1, "A", date(2018, 2, 28)), (2, "A", date(2018, 3, 1)), (2, "A", date(2018, 3, 1)), (3, "A", date(2018, 6, 1)),
        (4, "B", date(2018, 1, 5)), (5, "B", date(2018, 4, 30)), (6, "B", date(2018, 5, 1)),
        (7, None, date(2018, 5, 1)), (8, "B", None), (9, "a", date(2018, 5, 1)),
    ]
    fact = product.load_sales_fact(
        spark, spark.createDataFrame(sales, "id long, prod_cd string, sale_date date"), spark.createDataFrame(versions, VERSIONS)
    )
    assert sorted((r.id, r.leaflkp, r.leaf_label, r.date_pull) for r in fact.collect()) == [
        (1, 1, "first", "201802"), (2, 1, "renamed", "201803"), (2, 1, "renamed", "201803"), (3, None, None, "201806"),
        (4, None, None, "201801"), (5, 2, "new", "201804"), (6, 3, "next", "201805"),
        (7, None, None, "201805"), (8, None, None, None), (9, None, None, "201805"),
    ]


def test_premium_is_earned_evenly(spark):
    rows = [
        ("100.00", date(2018, 1, 31), 3, "x"), ("-0.05", date(2018, 2, 1), 2, "x"), ("-0.05", date(2018, 2, 1), 2, "x"),
        ("7.77", date(2018, 3, 9), None, None), ("5.00", date(2018, 3, 9), 0, "x"), ("12.34", date(2017, 11, 2), 2**31 - 1, "y"),
        ("9999999999.99", date(2018, 5, 1), 7, "y"), ("0.00", date(2018, 4, 1), 1, "z"),
    ]
    want = defaultdict(lambda: [Decimal(0)] * 4)
    for amount, start, term, agent in rows:
        amount, at = Decimal(amount), start.year * 12 + start.month - 1
        last = 2018 * 12 + 4
        months = range(at, min(at + (term or 0), last + 1)) or [at]
        for month in months:
            earned = [
                (amount * k / term).quantize(Decimal("0.01"), ROUND_HALF_UP) if term else Decimal(0)
                for k in (month - at, month - at + 1)
            ]
            new = [amount * (month == at), Decimal(0) if term else amount, earned[1] - earned[0], amount - earned[1] if term else 0]
            key = (f"{month // 12}{month % 12 + 1:02}", agent)
            want[key] = [a + b for a, b in zip(want[key], new)]
    df = spark.createDataFrame(
        [(Decimal(a), *rest) for a, *rest in rows], "premium____ decimal(12,2), eff_date date, term__months_ int, agent_code string"
    )
    assert {(r.month, r.agent_code): list(r[2:]) for r in premium.earned_by_month(df).collect()} == dict(want)
    assert premium.earned_by_month(df.limit(0)).count() == 0


def test_places_near_the_date_line_and_the_poles(spark):
    places = [
        (0.0, 179.99), (0.0, -179.99), (0.01, 180.0), (0.0, -180.0), (89.98, 0.0), (89.98, 180.0), (89.99, 90.0), (90.0, 5.0),
        (-90.0, 0.0), (45.0, 7.0), (45.0449, 7.0), (45.0450, 7.0), (45.0, 7.06), (45.0, 7.07),
    ]
    rows = [(lat, lon, i + 1) for i, (lat, lon) in enumerate(places)]

    def km(a, b):
        (p, l), (q, m) = ((math.radians(x[0]), math.radians(x[1])) for x in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    want = {}
    for a in rows:
        near = [b[2] for b in rows if km(a, b) <= 5]
        want[a] = (sum(near), len(near))
    got = count_nearby(spark.createDataFrame(rows, "latitude double, longitude double, n_addresses long"), 5.0).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_premiums_of_any_amount_add_up_to_few_groups(spark):
    rows = [(Decimal(k) / 100, date(2018, 1, 1 + k % 28), 12, "A") for k in range(-3000, 3000)] + [(Decimal(5), date(2018, 1, 2), 0, "A")]
    df = spark.createDataFrame(rows, "premium____ decimal(12,2), eff_date date, term__months_ int, agent_code string")
    alike = premium.add_up_alike(df)
    assert alike.count() == 12 + 11 + 1
    assert alike.selectExpr("sum(premium)", "sum(n)").first()[:] == (-3000 + 500, 6001)
