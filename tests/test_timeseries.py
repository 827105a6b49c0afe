import datetime as dt
import random

import pytest

from tidemark.operators.timeseries import exponential_smoothing, forward_fill, per_series_day, resample_chunked, resample_interpolate

UTC = dt.timezone.utc


def _series(spark, rows):
    return spark.createDataFrame([(k, t.replace(tzinfo=UTC), v) for k, t, v in rows],
                                 "web_id string, timestamp timestamp, counts bigint")


# Readings off the minute grid and not on one line, so a wrong neighbour shows.
UNEVEN = [("lobby", dt.datetime(2024, 5, 7, 9, 0, 30), 100), ("lobby", dt.datetime(2024, 5, 7, 9, 2, 30), 140),
          ("lobby", dt.datetime(2024, 5, 7, 9, 4, 30), 20)]


def _out(df):
    return sorted((r["web_id"], r["timestamp"].astimezone(UTC).replace(tzinfo=None), r["counts"]) for r in df.collect())


def test_resampling_interpolates_between_the_nearest_readings(spark):
    got = {t.minute: v for _, t, v in _out(resample_interpolate(_series(spark, UNEVEN)))}
    assert {m: got[m] for m in (1, 2, 3, 4)} == {1: 110, 2: 130, 3: 110, 4: 50}


def _brute_resample(rows, step):
    by = {}
    for k, t, v in rows:
        if v is not None:
            by.setdefault(k, {}).setdefault(t, []).append(v)
    out = []
    for k, pts in by.items():
        ts = sorted(pts)
        mean = {t: sum(pts[t]) / len(pts[t]) for t in ts}
        sec = [int(t.replace(tzinfo=UTC).timestamp()) for t in ts]
        g = -(-sec[0] // step) * step
        while g <= sec[-1]:
            i = max(j for j in range(len(sec)) if sec[j] <= g)
            if sec[i] == g:
                val = mean[ts[i]]
            else:
                v0, v1 = mean[ts[i]], mean[ts[i + 1]]
                val = v0 + (v1 - v0) * (g - sec[i]) / (sec[i + 1] - sec[i])
            out.append((k, dt.datetime.fromtimestamp(g, UTC).replace(tzinfo=None), val))
            g += step
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_resample_matches_brute_force_across_bucket_edges(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for k in ("hot", "cold"):
        for _ in range(40 if k == "hot" else 6):  # made-up readings, off-grid, repeated, NULL
            rows.append((k, base + dt.timedelta(seconds=rnd.randrange(0, 4 * 3600)), rnd.choice([None, rnd.randrange(100)])))
    rows.append(("single", base + dt.timedelta(minutes=7), 5))
    rows.append(("single_off", base + dt.timedelta(seconds=7), 5))
    df = _series(spark, rows)
    want = _brute_resample(rows, 60)
    for bucket in (None, 600, 86400):  # small buckets force stitching across many edges
        got = _out(resample_interpolate(df, bucket_seconds=bucket))
        assert [(k, t) for k, t, _ in got] == [(k, t) for k, t, _ in want]
        assert all(abs(x - y) < 1e-9 for (_, _, x), (_, _, y) in zip(got, want))


def test_forward_fill_uses_latest_strictly_earlier_value(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    rows = [("a", t(0), None), ("a", t(1), 5), ("a", t(1), 7), ("a", t(2), None), ("a", t(2), 9),
            ("a", t(59), None), ("b", t(3), None)]
    df = _series(spark, rows)
    for bucket in (60, 86400):
        key = lambda x: tuple((v is None, v if v is not None else 0) for v in x)
        got = sorted(((r["web_id"], r["timestamp"].minute, r["counts"], r["counts_filled"])
                      for r in forward_fill(df, bucket_seconds=bucket).collect()), key=key)
        assert got == sorted([("a", 0, None, None), ("a", 1, 5, 5), ("a", 1, 7, 7), ("a", 2, None, 7),
                              ("a", 2, 9, 9), ("a", 59, None, 9), ("b", 3, None, None)], key=key)


def test_a_calculation_runs_per_series_and_day(spark):
    at = lambda day, hour: dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc)
    rows = [("p", at(28, 3), 10), ("p", at(28, 1), 4), ("p", at(28, 1), 8), ("p", at(29, 0), 50), ("p", at(29, 1), None), ("q", at(28, 2), 1)]
    df = spark.createDataFrame(rows, "web_id string, timestamp timestamp, counts long")
    smooth = per_series_day(df, exponential_smoothing(0.3), "smoothed").orderBy("web_id", "timestamp").collect()
    assert [(r.web_id, r.counts, round(r.smoothed, 6)) for r in smooth] == [("p", 6, 6), ("p", 10, 7.2), ("p", 50, 50), ("q", 1, 1)]
    total = per_series_day(df, lambda values: values.cumsum(), "total").orderBy("web_id", "timestamp").collect()
    assert [r.total for r in total] == [6, 16, 50, 1]
