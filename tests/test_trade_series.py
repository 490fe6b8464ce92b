"""Changes of level, earlier prices and the product space against plain versions.

All trade lines here are made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tessera.operators import product_space, trade_series

FIELDS = "country_or_area string, year string, comm_code string, flow string, trade_usd string, quantity string, quantity_name string, source_file string, loaded_at timestamp"
T0 = dt.datetime(2017, 3, 1)


def line(country="Chile", year="2000", code="010110", flow="Export", usd="1", quantity="1", unit="kg", minutes=0):
    return (country, year, code, flow, usd, quantity, unit, "f.csv", T0 + dt.timedelta(minutes=minutes))


def every_cutting(values):
    """The cheapest cutting, by trying them all."""
    n = len(values)
    per_cut = 3 * math.log(n) * np.var(values)
    found = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            cost = sum(((values[a:z] - values[a:z].mean()) ** 2).sum() for a, z in itertools.pairwise(edges)) + count * per_cut
            found.append((cost, count, cuts))
    cheapest = min(found)[0]
    _, _, cuts = min((f for f in found if f[0] < cheapest + 1e-9), key=lambda f: f[1:])
    return list(itertools.pairwise([0, *cuts, n]))


@pytest.mark.parametrize("seed", range(40))
def test_level_runs_equal_every_cutting(seed):
    draw = np.random.default_rng(seed)
    size = int(draw.integers(1, 13))
    values = draw.normal(0, 0.05, size) + 5 * (np.arange(size) >= draw.integers(0, size)) + 3 * (np.arange(size) >= draw.integers(0, size))
    values = np.round(values) if seed % 3 == 0 else values  # with ties
    assert trade_series.level_runs(values) == every_cutting(values)


def test_a_symmetric_series_is_cut_at_the_earlier_place():
    values = np.array([0.0] * 9 + [1.0] + [2.0] * 9)
    assert trade_series.level_runs(values) == every_cutting_at_one(values) == [(0, 9), (9, 19)]
    assert trade_series.level_runs(np.array([1.0])) == [(0, 1)] and trade_series.level_runs(np.ones(30)) == [(0, 30)]


def every_cutting_at_one(values):
    n, squared = len(values), lambda v: ((v - v.mean()) ** 2).sum()
    costs = {cut: squared(values[:cut]) + squared(values[cut:]) for cut in range(1, n)}
    best = min(c for c in costs if costs[c] < min(costs.values()) + 1e-9)
    return [(0, best), (best, n)]


def test_value_breaks_of_a_country(spark):
    rows = [line(" Chile" if y % 2 else "chile", str(y), usd="100" if y < 2010 else "1000") for y in range(1990, 2017) if y != 2001]
    rows += [line(year="2005", code="TOTAL", usd="99999"), line(year="20x5"), line(year="2006", usd="1e9"), line(year="2006", usd="-5"), line("Peru", usd="7")]
    found = trade_series.value_breaks(spark.createDataFrame(rows, FIELDS)).orderBy("country", "first_year").collect()
    assert [tuple(r)[:5] for r in found] == [("chile", "Export", 1990, 2009, 19), ("chile", "Export", 2010, 2016, 7), ("peru", "Export", 2000, 2000, 1)]
    assert [r["level"] for r in found] == pytest.approx([100, 1000, 7])
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(10) and found[2]["change"] is None


@pytest.mark.parametrize("together", [1 << 17, 100, 0])
def test_last_price_equals_a_nested_loop(spark, monkeypatch, together):
    monkeypatch.setattr(trade_series, "ORDERED_TOGETHER", together)
    draw = random.Random(2)
    rows = [
        line(code=draw.choice(["1", "1", "1", "2"]), usd=draw.choice(["5", "12", "n/a", "-3", "8."]), quantity=draw.choice(["2", "4", "0", "", "-1", None]),
             unit=draw.choice(["kg", "m"]), minutes=draw.randint(0, 60))
        for _ in range(400)
    ]
    rows += [rows[0]] * 5 + [line(year="year")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the frequent commodity spans several chunks
    try:
        found = trade_series.price_asof(spark.createDataFrame(rows, FIELDS)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def price(usd, quantity):
        number = lambda t: float(t) if t and t[-1].isdigit() and t.lstrip("-").replace(".", "", 1).isdigit() else None
        return number(usd) / number(quantity) if number(usd) is not None and (number(quantity) or 0) > 0 else None

    records = [(r[2], r[6], r[8], price(r[4], r[5])) for r in rows if r[1] != "year"]
    want = []
    for code, unit, loaded, own in records:
        earlier = [(-t.timestamp(), p, t) for c, u, t, p in records if (c, u) == (code, unit) and t < loaded and p is not None]
        last = min(earlier, default=(0, None, None))
        want.append((code, unit, loaded, own, last[1], last[2]))
    got = [(r["comm_code"], r["quantity_name"], r["loaded_at"], r["price"], r["last_price"], r["last_loaded_at"]) for r in found]
    assert sorted(map(str, got)) == sorted(map(str, want))


@pytest.mark.parametrize("together", [1 << 17, 0])
def test_last_price_of_records_without_code_unit_or_time(spark, monkeypatch, together):
    monkeypatch.setattr(trade_series, "ORDERED_TOGETHER", together)
    untimed = (*line(code="3", usd="9")[:-1], None)
    endless = {"usd": "9" * 400, "quantity": "9" * 400}  # each infinite, so their price is no number
    rows = [line(code=None), line(code=None, minutes=1), line(unit=None), line(unit=None, minutes=1), untimed, untimed, line(code="3")]
    rows += [line(code="4", **endless), line(code="4", minutes=1, **endless), line(code="4", usd="7", minutes=1), line(code="4", minutes=2)]
    found = trade_series.price_asof(spark.createDataFrame(rows, FIELDS)).where("last_price IS NOT NULL").collect()
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    got = sorted((r["comm_code"], str(r["loaded_at"]), str(r["last_price"]), str(r["last_loaded_at"])) for r in found)
    assert got == [("3", str(T0), "9.0", "None"), *[("4", str(at(1)), "nan", str(T0))] * 2, ("4", str(at(2)), "7.0", str(at(1)))]


def test_records_are_shuffled_once_for_their_last_price(spark):
    found = trade_series.price_asof(spark.createDataFrame([line(), line(minutes=1)], FIELDS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("block", [512, 4])
def test_product_space_equals_one_list_of_all_links(spark, monkeypatch, block):
    monkeypatch.setattr(product_space, "MERGED", 3)
    draw = random.Random(5)
    exports = {(c, k): draw.randint(1, 9) for c in "abcdefgh" for k in range(20) if draw.random() < 0.4} | {("z", 99): 5}
    rows = [line(c, "2001", f"{k:03d}", usd=str(usd)) for (c, k), usd in exports.items()] + [line("a", code="000", flow="Import", usd="999")]
    found = product_space.product_space(spark.createDataFrame(rows, FIELDS).repartition(4), block).collect()

    of = lambda keep: sum(usd for key, usd in exports.items() if keep(key))
    everything, strong = of(lambda _: True), {}
    for (c, k), usd in exports.items():
        if usd / of(lambda key: key[0] == c) / (of(lambda key: key[1] == k) / everything) >= 1 - 1e-9:
            strong.setdefault(f"{k:03d}", set()).add(c)
    links = [(-len(strong[a] & strong[b]) / max(len(strong[a]), len(strong[b])), a, b) for a, b in itertools.combinations(sorted(strong), 2) if strong[a] & strong[b]]
    group, want = {k: {k} for k in strong}, {}
    for proximity, a, b in sorted(links):
        if group[a] is not group[b]:
            want[a, b] = (len(strong[a] & strong[b]), -proximity)
            group[a] |= group[b]
            for k in group[a]:
                group[k] = group[a]
    assert {(r["commodity_a"], r["commodity_b"]): (r["common"], r["proximity"]) for r in found} == want
    assert len(found) == len(want) > 10


def test_results_of_empty_tables(spark):
    empty = spark.createDataFrame([], FIELDS)
    for job in (trade_series.value_breaks, trade_series.price_asof, trade_series.price_index, product_space.product_space):
        assert job(empty).count() == 0


def test_doubled_prices_give_link_two(spark):
    rows = [line(year=str(2000 + y), code=code, usd=str(2**y * 10 * n), quantity=str(n)) for y in range(3) for code, n in (("1", 3), ("2", 5 + y))]
    found = trade_series.price_index(spark.createDataFrame([*rows, line(year="2010")], FIELDS)).orderBy("year").collect()
    assert [(r["items"], r["link"] and round(r["link"], 9), round(r["price_index"], 6)) for r in found] == [(0, None, 100), (2, 2, 200), (2, 2, 400), (0, None, 100)]
