"""Dense numbering against a full sort of the same rows."""

import random
from datetime import datetime, timedelta

import pytest

from riskloom.operators.numbering import renumber_events


@pytest.mark.parametrize("partitions", [None, 1, 50])
def test_renumbering_equals_a_full_sort(spark, partitions):
    rnd = random.Random(11)
    base = datetime(2026, 1, 1)
    # Half of the events have no user, minute-precision times make ties common, and some events are repeated.
    data = [
        (i, None if rnd.random() < 0.5 else rnd.randint(1, 40), base + timedelta(minutes=rnd.randint(0, 300)))
        for i in range(1, 1_001)
    ]
    rows = data + data[:50]
    rnd.shuffle(rows)
    got = renumber_events(spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_timestamp timestamp_ntz"), partitions)
    want = sorted(data, key=lambda r: (r[1] is None, r[1] or 0, r[2], r[0]))
    assert {r["event_id"]: r["new_event_id"] for r in got.collect()} == {r[0]: i for i, r in enumerate(want, 1)}


def test_no_events(spark):
    assert not renumber_events(spark.createDataFrame([], "event_id bigint, user_id bigint, event_timestamp timestamp_ntz")).count()
