"""Slower statements and admission queues, compared with plain Python on made-up queries."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

from feedlake.plans.history_reports import LONGEST_WAIT_MS, queue_blocking_queries, statement_slowdowns
from feedlake.session import use_utc

STATE = ("query_id string, user string, query_state string, statement string, start_time timestamp, end_time timestamp, "
         "duration_ms bigint, attrs struct<pool: string, admission_result: string, planning_wait_time: string>")
SPLIT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def test_slowdowns(spark):
    use_utc(spark)
    rng, runs, rows = random.Random(5), defaultdict(lambda: ([], [])), []
    for i in range(900):
        shape, ms = min(rng.randrange(60), 30), rng.choice([0, 5, 5, rng.randrange(1000)])
        start = SPLIT + dt.timedelta(microseconds=rng.choice([-1, 0, 10**10, -10**10]))
        ok = rng.random() > 0.1
        rows.append((str(i), "u", "FINISHED" if ok else "EXCEPTION", f"select  c{shape}, {i} /* made up */ FROM t", start, None, ms, None))
        if ok:
            runs[f"select c{shape}, ? from t"][start >= SPLIT].append(ms)
    rows += [("a", "u", "FINISHED", None, SPLIT, None, 5, None), ("b", "u", "FINISHED", "only new", SPLIT, None, 5, None),
             ("c", "u", "FINISHED", "select c1, 2 from t", None, None, 5, None), ("d", "u", "FINISHED", "select c1, 2 from t", SPLIT, None, None, None)]
    expected = {(f, len(old), len(new), median(old), median(new), (median(new) - median(old)) * len(new))
                for f, (old, new) in runs.items() if old and new and median(new) > median(old)}
    got = statement_slowdowns(spark, "", state=spark.createDataFrame(rows, STATE))
    assert {tuple(r) for r in got.collect()} == expected and expected


def test_blocking_queries(spark):
    use_utc(spark)
    rng, rows, runs, waits = random.Random(9), [], [], []
    for i in range(700):
        start = rng.choice([-3_000_000, 0, rng.randrange(10**7), rng.randrange(10**9)])
        wait = rng.choice(["0", "7", str(rng.randrange(10**5)), str(rng.randrange(10**8)), None, "soon", "9" * 18, "9" * 30])
        result = rng.choice(["Admitted immediately", "Admitted (QUEUED)", "queued", None])
        end = rng.choice([None, start, start + rng.randrange(10**4), start + rng.randrange(10**7), start + 10**12])
        pool, user = rng.choice(["a", "a", "a", "A", None]), rng.choice(["x", "y", "z", None])
        at = lambda ms: None if ms is None else SPLIT + dt.timedelta(milliseconds=ms)
        rows.append((str(i), user, "FINISHED", "s", at(start), at(end), 1, (pool, result, wait)))
        queued = result and "queued" in result.lower() and wait and wait.isdigit()
        admitted = start + (min(int(wait), LONGEST_WAIT_MS) if queued else 0)
        waits.append((user, pool, start, admitted))
        if end is not None and end > admitted:
            runs.append((str(i), user, pool, admitted, end))
    expected = {}
    for query, user, pool, start, end in runs:
        held = [(u, min(end, e) - max(start, s)) for u, p, s, e in waits if p == pool and max(start, s) < min(end, e)]
        if held:
            expected[query] = (user, pool, len(held), len({u for u, _ in held if u}), float(sum(ms for _, ms in held)))
    rows.append(("no start", "x", "FINISHED", "s", None, SPLIT, 1, ("a", "queued", "5")))
    got = queue_blocking_queries(spark, "", state=spark.createDataFrame(rows, STATE)).collect()
    assert len(got) == len(expected) > 50 and {r[0]: tuple(r)[1:] for r in got} == expected
    calm = spark.createDataFrame(rows[:0], STATE)
    assert queue_blocking_queries(spark, "", state=calm).count() == 0
