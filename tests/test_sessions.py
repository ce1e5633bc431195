import datetime as dt

from logtide.operators.clicks import crawler_sessions


def test_sessions_end_after_more_than_half_an_hour(spark):
    start = dt.datetime(2024, 3, 1, 23, 50)
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    # 1,800 seconds continue a session, 1,801 open a new one; late clicks join two sessions
    clicks = [("a", 0, 1), ("a", 0, 1), ("a", 1800, 2), ("a", 3601, 1), ("", 0, 3), ("", 3000, 3), ("", 1500, 4)]
    table = spark.createDataFrame([(ip, after(s), c) for ip, s, c in clicks], "ip string, event_time timestamp, course_id int")
    found = {(r.ip, r.session_start, r.session_end, r.clicks, r.courses) for r in crawler_sessions(table).collect()}
    assert found == {("a", after(0), after(1800), 3, 2), ("a", after(3601), after(3601), 1, 1), ("", after(0), after(3000), 3, 2)}
