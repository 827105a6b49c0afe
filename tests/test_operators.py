import datetime as dt

from tidemark.operators.series import date_spine, number_series


def test_series_boundaries(spark):
    assert [r.n for r in number_series(spark, -2, 1).orderBy("n").collect()] == [-2, -1, 0, 1]
    leap = [r["date"] for r in date_spine(spark, "2024-02-28 23:15", "2024-03-02 00:05").orderBy("date").collect()]
    assert leap == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert date_spine(spark, "2023-12-30", "2024-01-02", inclusive=True).count() == 4
    assert date_spine(spark, "2024-06-09", "2024-06-09").count() == 0
