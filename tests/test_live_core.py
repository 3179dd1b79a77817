"""The core of live links, streamed with a stop half way, against peeling every date's links."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from graphpeel.operators.steps import ResumeError
from graphpeel.streaming import live_core

from tests import model

START = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
DAYS = 9


def reports(seed):
    """Made-up sightings and retractions, ``(src, dst, time, loaded_at)``, in landing order."""
    rng = random.Random(seed)
    seen, gone = [], []
    for _ in range(420):
        a, b = rng.randrange(16), rng.randrange(16)
        loaded = START + datetime.timedelta(seconds=rng.randrange(DAYS * 86400))
        time = loaded - datetime.timedelta(seconds=rng.choice([0, 60, 86400]))
        (gone if rng.random() < 0.45 else seen).append((a, b if rng.random() < 0.97 else None, time, loaded))
    seen += rng.sample(seen, 5)  # delivered twice
    return [sorted(rows, key=lambda r: r[3]) for rows in (seen, gone)]


def changes(seen, gone, k):
    """``(day, id, change)`` by peeling the live links of each date on their own."""
    out, before = set(), set()
    for day in range(DAYS):
        end = START + datetime.timedelta(days=day + 1)

        def latest(rows, end=end):
            times = {}
            for a, b, time, loaded in rows:
                if b is not None and loaded < end:
                    pair = min(a, b), max(a, b)
                    times[pair] = max(times.get(pair, time), time)
            return times

        last, off = latest(seen), latest(gone)
        core, _ = model.k_core({p for p, t in last.items() if p not in off or off[p] < t}, k)
        date = (START + datetime.timedelta(days=day)).date()
        out |= {(date, i, "enter") for i in core - before} | {(date, i, "leave") for i in before - core}
        before = core
    return out, before


def land(spark, rows, folder, time, first, last):
    """Write files ``first`` to ``last`` of 6, in landing order."""
    for i in range(first, last):
        part = rows[len(rows) * i // 6 : len(rows) * (i + 1) // 6]
        table = spark.createDataFrame(part, f"src bigint, dst bigint, {time} timestamp, loaded_at timestamp")
        table.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(("seed", "files", "fold"), [(1, 1, 2), (2, 3, 8)])
def test_changes_after_a_stop_equal_peeling_each_date(spark, scratch, monkeypatch, seed, files, fold):
    monkeypatch.setattr(live_core, "FOLD_AFTER", fold)
    seen, gone = reports(seed)
    target = f"{scratch}/out"
    for first, last in ((0, 3), (3, 6)):
        land(spark, seen, f"{scratch}/seen", "seen_at", first, last)
        land(spark, gone, f"{scratch}/gone", "retracted_at", first, last)
        stream = live_core.read_reports(spark, f"{scratch}/seen", f"{scratch}/gone", files)
        live_core.stream_live_core(stream, 3, target, f"{scratch}/checkpoint").awaitTermination()
        live_core.flush_live_core(spark, target)  # the first flush gives way to later batches
    want, core = changes(seen, gone, 3)
    assert want
    found = [tuple(r) for r in live_core.live_core_changes(spark, target).collect()]
    assert len(found) == len(want) and set(found) == want
    assert {r.id for r in live_core.live_core(spark, target).collect()} == core
    # A run without new files changes nothing.
    stream = live_core.read_reports(spark, f"{scratch}/seen", f"{scratch}/gone", files)
    live_core.stream_live_core(stream, 3, target, f"{scratch}/checkpoint").awaitTermination()
    assert live_core.live_core_changes(spark, target).where(F.col("id") >= 0).count() == len(want)
    with pytest.raises(ResumeError):
        live_core.stream_live_core(stream, 4, target, f"{scratch}/checkpoint")


def test_nothing_landed(spark, scratch):
    assert live_core.live_core(spark, f"{scratch}/none").count() == live_core.live_core_changes(spark, f"{scratch}/none").count() == 0
    live_core.flush_live_core(spark, f"{scratch}/none")
