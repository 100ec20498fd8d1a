"""Approximate jobs checked against exact answers within their stated error."""

import os

import pytest

from compare import duck
from panelcast.plans import evaluation, panel, preparation, reports


def _rank_ok(values, v, q, slack=0.01):
    """True if ``v`` is a value whose rank among ``values`` lies within slack*n of q*n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in set(values) and lo - slack * n <= q * n <= hi + slack * n


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_covariate_medians_within_rank_error(spark, folder):
    got = preparation.approx_covariate_medians(spark, folder).first()
    joined = duck(preparation._SALES_COVARIATES_SQL + " SELECT * FROM sales_covariates", folder)
    for c in ("Temperature", "Fuel_Price", "CPI", "Unemployment"):
        vals = [float(x) for x in joined[c].dropna()]
        assert _rank_ok(vals, got[c], 0.5), c


def test_approx_date_cutoff_within_rank_error(spark, folder):
    got = evaluation.approx_date_cutoff(spark, folder).first()
    dates = duck(panel.PANEL_CTE_SQL + " SELECT Date FROM panel", folder)["Date"]
    vals = [d.date() for d in dates]
    assert got["rows"] == len(vals)
    assert _rank_ok(vals, got["cutoff_date"], 0.8)


def test_approx_departments_per_store(spark, folder):
    got = {r["Store"]: r for r in reports.approx_departments_per_store(spark, folder).collect()}
    exact = duck("""SELECT Store, count(*) AS rows, count(DISTINCT Dept) AS departments,
                    count(DISTINCT Date) AS dates FROM store_sales
                    WHERE Store IS NOT NULL AND Dept IS NOT NULL GROUP BY Store""", folder)
    assert set(got) == set(int(s) for s in exact["Store"])
    for r in exact.itertuples():
        g = got[int(r.Store)]
        assert g["rows"] == r.rows
        for name, true in (("departments", r.departments), ("dates", r.dates)):
            if true < 100:
                assert g[name] == true, (r.Store, name)
            else:
                assert abs(g[name] - true) <= 0.05 * true, (r.Store, name)


def test_approx_sales_quantiles_by_dept(spark, folder):
    got = reports.approx_sales_quantiles_by_dept(spark, folder).collect()
    sales = duck(panel.CURRENT_SALES_SQL.join(["WITH ", " SELECT Dept, Weekly_Sales FROM current_sales "
                                               "WHERE Weekly_Sales IS NOT NULL"]), folder)
    by_dept = sales.groupby("Dept")["Weekly_Sales"].apply(list).to_dict()
    assert {int(r["Dept"]) for r in got} == {int(d) for d in by_dept}
    for r in got:
        vals = by_dept[r["Dept"]]
        assert r["rows"] == len(vals)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert _rank_ok(vals, v, q), (r["Dept"], q)
