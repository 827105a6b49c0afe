import datetime as dt

from tidemark.plans import feed_health

UTC = dt.timezone.utc


def test_delivery_report_counts_copies_redeliveries_and_late_messages(spark):
    """Made-up messages: a copy, the same uuid sent again on the next day, a broken body."""
    day1, day2 = dt.datetime(2024, 3, 1, 9, tzinfo=UTC), dt.datetime(2024, 3, 2, 10, tzinfo=UTC)
    body = lambda uuid: f'{{"context": {{}}, "injested": {int(day1.timestamp() * 1000)}, "uuid": "{uuid}"}}'.encode()
    rows = [(0, 1, day1, body("a")), (0, 1, day1, body("a")), (0, 2, day2, body("a")), (1, 1, day1, body("b")), (1, 2, day1, b"{broken")]
    got = feed_health.delivery_report(spark.createDataFrame(rows, "hub_partition int, sequence_number long, enqueued_time timestamp, body binary"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, day1.date(), 2, 1, 0, 0, 0), (0, day2.date(), 1, 1, 0, 1, 1), (1, day1.date(), 2, 2, 1, 0, 0)]


def test_gaps_at_the_ends_of_the_number_range(spark):
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    low, high = -2 ** 63, 2 ** 63 - 1
    rows = [(0, low, at), (0, high, at), (1, 5, at), (1, 5, at), (1, 6, at)]
    got = feed_health.gap_report(spark.createDataFrame(rows, "hub_partition int, sequence_number long, enqueued_time timestamp")).collect()
    assert [(r.hub_partition, r.first_missing, r.last_missing, int(r.missing)) for r in got] == [(0, low + 1, high - 1, 2 ** 64 - 2)]
