import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

from forgelake.operators.changes import detect_changes
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset
from tests.support.rows import parse_ts


def test_detect_changes_matches_sequential_scan(spark):
    rng = random.Random(1)
    start = parse_ts("1969-12-31 20:00")
    values = ["a", "a", "a", "", None]
    snapshots, expected = [], Counter()
    for key, length in enumerate([1, 2, 5, 12, 30, 300]):
        minutes = sorted(rng.sample(range(600), length))
        history = [
            (key, start + timedelta(minutes=m), rng.choice(values)) for m in minutes
        ]
        snapshots += history
        changes = [
            next(run) for _, run in groupby(history, key=lambda snapshot: snapshot[2])
        ]
        next_times = [time for _, time, _ in changes[1:]] + [None]
        expected.update(
            (*change, n + 1, next_times[n]) for n, change in enumerate(changes)
        )
    rng.shuffle(snapshots)

    snapshots_df = create_local_df(
        spark, snapshots, "key int, time timestamp_ntz, value string"
    )
    assert (
        to_multiset(detect_changes(snapshots_df, ["key"], "time", ["value"]))
        == expected
    )
