"""Sessions of streamed events, compared with a plain pass over each user's events."""

import datetime
import random

from formatbench.streaming import sessions


def plain(events, gap):
    found = []
    for user, ts in sorted((user, ts) for user, ts in events if user is not None and ts is not None):
        if found and found[-1][0] == user and ts - found[-1][2] <= gap:
            found[-1][2:] = [ts, found[-1][3] + 1]
        else:
            found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_sessions_survive_stops(spark, scratch):
    rng, start, hour = random.Random(6), datetime.datetime(2024, 3, 30), datetime.timedelta(hours=1)
    events = sorted((start + hour * rng.randrange(200), rng.randrange(6)) for _ in range(300))
    events = [(user, ts) for ts, user in events] + [(None, start + 200 * hour), (3, None)]
    source, checkpoint, out = f"{scratch}/events", f"{scratch}/checkpoint", f"{scratch}/sessions"
    run = lambda: sessions.start_sessions(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    published = []
    for k in range(0, len(events), 120):
        spark.createDataFrame(events[k : k + 120], "user_id long, ts timestamp_ntz").coalesce(1).write.mode("append").parquet(source)
        run()
        published.append(sessions.published_sessions(spark, out).count())
    assert published[1] > 0  # finished sessions appear while events still come in
    sessions.close_sessions(spark, checkpoint)
    run()
    assert sorted(map(tuple, sessions.published_sessions(spark, out).collect())) == plain(events, 8 * hour)
