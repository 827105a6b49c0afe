"""Laws that hold for any input: histogram cells add up, merges equal recomputes,
compaction keeps every row."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.plans import activity as act
from tidemark.plans import maintenance as mt
from tidemark.plans import reports

D0 = dt.date(2021, 1, 1)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 120), st.one_of(st.none(), st.integers(-5000, 5000))), min_size=1, max_size=30))
def test_histogram_cells_add_up_to_the_amounts(spark, rows):
    data = [(1, "c", "b", dt.datetime(2024, 1, 1) + dt.timedelta(days=d), None if a is None else decimal.Decimal(a) / 100)
            for d, a in rows]
    df = spark.createDataFrame(data, "user_id int, category string, brand string, sale_date timestamp_ntz, amount decimal(10,2)")
    got = reports.monthly_histogram(df).collect()
    assert sum(r["row_count"] for r in got) == sum(1 for _, a in rows if a is not None)
    assert all(r["bar"] == "*" * r["row_count"] for r in got)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 500), st.booleans()), min_size=1, max_size=30),
       st.integers(0, 500))
def test_first_visit_merge_equals_recompute(spark, rows, split):
    ts = lambda d: dt.datetime.combine(D0 + dt.timedelta(d), dt.time(12), tzinfo=dt.timezone.utc)
    data = [(u, "10.0.0.1" if ip else None, ts(d), D0 + dt.timedelta(d)) for u, d, ip in rows]
    df = spark.createDataFrame(data, "user_id string, device_ip string, activity_datetime timestamp, zPartKey date")
    early = df.where(df.zPartKey < D0 + dt.timedelta(split))
    late = df.where(df.zPartKey >= D0 + dt.timedelta(split))
    state = act.first_visits(act.identity_rows(early))
    once = act.merge_first_visits(state, act.identity_rows(late))
    twice = act.merge_first_visits(once, act.identity_rows(late))
    full = act.first_visits(act.identity_rows(df))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(full.collect())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.text(max_size=5)), min_size=1, max_size=40), st.integers(1, 5))
def test_compaction_keeps_every_row(spark, tmp_path_factory, rows, files):
    root = str(tmp_path_factory.mktemp("compact"))
    df = spark.createDataFrame([(D0 + dt.timedelta(d), t) for d, t in rows], "zPartKey date, t string")
    df.repartition(files).write.partitionBy("zPartKey").parquet(f"{root}/src")
    report = mt.compact_table(spark, f"{root}/src", f"{root}/dst", target_bytes=1 << 20).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in report)
    a = sorted(spark.read.parquet(f"{root}/src").select("t", "zPartKey").collect())
    b = sorted(spark.read.parquet(f"{root}/dst").select("t", "zPartKey").collect())
    assert a == b
