"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        # DuckDB hands dates to pandas as midnight timestamps.
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between the two results as readable lines (empty if equal)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
    cols = list(spark_pdf.columns)
    a, b = _rows(spark_pdf, cols), _rows(duck_pdf, cols)
    for ra, rb in zip(a, b):
        if not _close(ra, rb, rel):
            problems.append(f"row differs:\n  spark {ra}\n  sql   {rb}")
            if len(problems) > 5:
                break
    return problems
