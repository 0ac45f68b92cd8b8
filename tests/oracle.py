"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if hasattr(v, "tolist") and not isinstance(v, (int, float, str)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return None
        return v
    return v


def _key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows(pdf):
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for x in r:
            if not isinstance(x, (list, tuple, str)) and not hasattr(x, "tolist") and pd.isna(x):
                x = None
            vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same(sdf, sql, data_dir):
    a = sdf.toPandas()
    b = duck(data_dir, sql)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra, rb = rows(a), rows(b)
    assert len(ra) == len(rb), (len(ra), len(rb))
    bad = [(x, y) for x, y in zip(ra, rb) if not _close(x, y)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}")
