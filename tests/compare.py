"""Order-free comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (list, tuple)):
        return (2, tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    return (5, str(v))


def rows(seq) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in seq)


def assert_same(df, expected_rows) -> None:
    got = rows(df.collect())
    want = rows(expected_rows)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}, extra {extra}")
