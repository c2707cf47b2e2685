"""Approximate queries stay within their stated error of the exact answers."""

import math
import os


from tidemark.plans import approx

from .helpers import duck


def test_distinct_changed_accounts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["commit_day"]: r for r in approx.approx_distinct_changed_accounts(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT CAST(commit_time AS DATE), count(*), count(DISTINCT account_id) FROM (SELECT DISTINCT * FROM account_cdc) "
        "WHERE operation IN (1, 2, 4) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, changes, accounts in exact:
        r = got[day]
        assert r["changes"] == changes
        tol = 2 if accounts < 40 else 0.05 * accounts
        assert abs(r["est_accounts"] - accounts) <= tol


def test_update_lag_quantiles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["txn_type_id"]: r for r in approx.approx_update_lag_quantiles(spark, folder).collect()}
    lags = duck(folder).execute(
        "SELECT txn_type_id, list(epoch_us(modified_on - created_on) / 1e6 ORDER BY 1) FROM card_txn "
        "WHERE created_on IS NOT NULL AND modified_on IS NOT NULL AND modified_on >= created_on GROUP BY 1"
    ).fetchall()
    for t, values in lags:
        values = sorted(values)
        n = len(values)
        assert got[t]["row_count"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[math.ceil(q * n) - 1]
            assert abs(got[t][name] - exact) <= 0.05 * abs(exact) + 1e-6


def test_hot_keys(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["merchant_id"]: r["est_share"] for r in approx.approx_hot_keys(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT merchant_id, count(*) / (SELECT count(*) FROM card_txn) FROM card_txn GROUP BY 1"
    ).fetchall())
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 and abs(s - exact[k]) <= 0.05 * exact[k] for k, s in got.items())


def test_check_keys(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = approx.approx_check_keys(spark, folder).collect()
    con = duck(folder)
    for r in got:
        cols = r["key_columns"]
        rows, distinct = con.execute(
            f"SELECT (SELECT count(*) FROM {r['table_name']}), (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {r['table_name']}))"
        ).fetchone()
        assert r["row_count"] == rows
        assert abs(r["est_distinct_keys"] - distinct) <= 0.03 * distinct
        if abs(distinct - rows) > 0.03 * rows:
            assert r["likely_unique"] == (distinct >= 0.97 * rows)
