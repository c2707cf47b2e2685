import datetime
import decimal
import os

import duckdb


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in r)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted([tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()], key=_key)


def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def sql_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted([tuple(norm(r[i]) for i in idx) for r in res.fetchall()], key=_key)
