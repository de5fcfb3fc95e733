import datetime as dt
import math

import pandas as pd


def _norm(v, digits=6):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(pdf: pd.DataFrame, digits: int = 6):
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for x in r:
            if not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x):
                x = None
            vals.append(_norm(x, digits))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, digits: int = 6):
    assert list(got.columns) == list(exp.columns)
    a, b = rows(got, digits), rows(exp, digits)
    assert len(a) == len(b)
    if a != b:
        diff = [x for x in a if x not in set(b)][:3]
        raise AssertionError(f"rows differ, e.g. {diff}")
