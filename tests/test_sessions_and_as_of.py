"""Sessions under late and repeated events, and records in force at a moment."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from crosspanel.operators.as_of import as_of_join

START = datetime(2024, 3, 1, 23, 0)
EVENT = "event_id long, ts timestamp_ntz, user_id long"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def brute_force(events, gap=30):
    out = []
    for user in {u for _, t, u in events if t and u is not None}:
        for moment in sorted(t for _, t, u in set(events) if u == user and t):
            if out and out[-1][0] == user and moment - out[-1][2] < timedelta(minutes=gap):
                out[-1][2:] = [moment, out[-1][3] + 1]
            else:
                out.append([user, moment, moment, 1])
    return sorted(map(tuple, out))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_record_in_force(spark):
    rnd = random.Random(2)
    day = lambda n: START + timedelta(days=n)
    moments = [(k, rnd.choice("abN"), day(rnd.randrange(-5, 120))) for k in range(200)] + [(500, None, day(50)), (501, "a", None)]
    records = [(rnd.choice("abc"), day(rnd.randrange(0, 100)), rnd.randrange(5)) for _ in range(60)] + [(None, day(1), 1), ("a", None, 2)]
    left = spark.createDataFrame(moments, "id long, k string, t timestamp_ntz")
    right = spark.createDataFrame(records, "k string, t timestamp_ntz, v long").selectExpr("k", "t", "struct(v) as record")
    for days in (1, 7, 1000):
        got = {r.id: r.record and r.record.v for r in as_of_join(left, right, ["k"], "t", days).collect()}
        want = {}
        for number, key, moment in moments:
            known = [(t, v) for k, t, v in records if key and moment and k == key and t and t <= moment]
            want[number] = max(known)[1] if known else None
        assert got == want
