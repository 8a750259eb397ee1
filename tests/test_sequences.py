"""Order- and time-window operators against brute-force answers on small rows."""

from __future__ import annotations

import datetime as dt
import random

from tellerflow.functions import columns as C
from tellerflow.operators.sequences import (even_blocks, max_rows_in_window, prefix_max_before,
                                            rows_near)
from tellerflow.plans.audits import late_arrivals, velocity_alerts


def test_prefix_max_matches_brute_force_across_blocks(spark):
    rnd = random.Random(7)
    ids = sorted(rnd.sample(range(1, 10_000), 300))  # sparse ids
    vals = [rnd.randint(0, 1000) for _ in ids]
    df = spark.createDataFrame(list(zip(ids, vals)), "id long, v long")
    got = {r.id: r.hwm for r in prefix_max_before(df, "id", "v", "hwm", rows_per_block=17).collect()}
    best = None
    for i, v in zip(ids, vals):
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_blocks_stay_even_beside_a_far_off_key(spark):
    df = spark.createDataFrame([(i,) for i in [*range(1000), 10**15]], "id long")
    sizes = [r["count"] for r in even_blocks(df, "id", 100).groupBy("_block").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 150
    assert prefix_max_before(df.limit(0), "id", "id", "hwm").count() == 0


def _brute_windows(events, width):
    out = {}
    for acct in {a for a, _ in events}:
        ts = sorted(t for a, t in events if a == acct)
        best = None
        for t in ts:
            n = sum(1 for u in ts if t <= u < t + width)
            if best is None or n > best[0] or (n == best[0] and t < best[1]):
                best = (n, t)
        out[acct] = best
    return out


def test_max_rows_in_window_matches_brute_force_with_hot_account(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    events = [(1, base + dt.timedelta(seconds=rnd.randint(0, 7200))) for _ in range(400)]
    events += [(a, base + dt.timedelta(seconds=rnd.randint(0, 7200)))
               for a in range(2, 12) for _ in range(15)]
    events += [(2, base + dt.timedelta(seconds=600))] * 3  # ties at one instant
    df = spark.createDataFrame(events, "account_id long, transaction_at timestamp_ntz")
    got = {r.account_id: (r.max_in_window, r.window_start) for r in
           max_rows_in_window(df, "account_id", C.micros("transaction_at"), 600_000_000,
                              "transaction_at").collect()}
    want = _brute_windows(events, dt.timedelta(seconds=600))
    assert got == want


def test_rows_near_counts_both_sides(spark):
    base = dt.datetime(2024, 1, 1)
    times = [0, 100, 599, 600, 1300, 5000]
    df = spark.createDataFrame([(1, i, base + dt.timedelta(seconds=s)) for i, s in enumerate(times)],
                               "a long, i long, t timestamp_ntz")
    got = {r.i: r.n for r in rows_near(df, "a", C.micros("t"), 600_000_000, "n").collect()}
    want = {i: sum(1 for u in times if abs(u - s) <= 600) for i, s in enumerate(times)}
    assert got == want


def test_late_arrivals_and_velocity_on_small_feed(spark):
    rows = [
        (1, "2024-01-10", "2024-01-10 10:00:00", 1),
        (2, "2024-01-12", "2024-01-12 10:00:00", 1),
        (3, "2024-01-10", "2024-01-10 09:00:00", 1),   # 2 days behind: late
        (3, "2024-01-10", "2024-01-10 09:00:00", 1),   # exact repeat
        (4, "2024-01-12", "2024-01-12 10:01:00", 1),
        (5, "2024-01-12", "2024-01-12 10:02:00", 1),
        (6, "2024-01-12", "2024-01-12 10:09:59.999999", 1),
        (7, "2024-01-12", "2024-01-12 10:10:00", 1),    # exactly 600 s later: outside
        (8, "2024-01-12", "2024-01-12 10:05:00", 1),
        (9, "2024-01-12", "2024-01-12 10:05:00", None),  # no account: ignored
    ]
    df = spark.createDataFrame(rows, "transaction_id long, transaction_date string, "
                                     "transaction_at string, account_id long")
    got = {r.day: (r.row_count, r.late_rows) for r in late_arrivals(df).collect()}
    assert got == {dt.date(2024, 1, 10): (2, 1), dt.date(2024, 1, 12): (7, 0)}
    v = velocity_alerts(df, min_rows=5).collect()
    assert [(r.account_id, r.max_in_window, r.window_start) for r in v] == \
        [(1, 5, dt.datetime(2024, 1, 12, 10, 0))]
