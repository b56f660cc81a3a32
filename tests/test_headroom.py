"""Alerts of a stream of made-up readings, whatever their order, against one pass in time order."""

import random

import pytest

from offsetvault.functions.records import DAY_MS
from offsetvault.streaming.headroom import current_alerts, judge_batch, sent_alerts, watch_headroom

SCHEMA = "topic string, partition int, ts_ms long, archived_to long, deletes_below long"


def in_order(rows):
    alerts = set()
    for p in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == p]
        archived = below = opened = None
        top = 0
        for ts in sorted({r[2] for r in own}):
            archived = max((r[3] for r in own if r[2] == ts and r[3] is not None), default=archived)
            below = max((r[4] for r in own if r[2] == ts and r[4] is not None), default=below)
            if below is None:
                continue
            first = min((r[2], -r[4]) for r in own if r[4] is not None)
            gap = below - (-first[1] if archived is None else archived)
            if gap > 0:
                opened, top = opened if opened is not None else ts, max(top, gap)
            elif opened is not None:
                alerts.add((p, opened, ts, top))
                opened, top = None, 0
        if opened is not None:
            alerts.add((p, opened, None, top))
    return alerts


def found(spark, folder):
    rows = current_alerts(spark, folder).selectExpr("partition", "unix_millis(opened_at)", "unix_millis(closed_at)", "max_exposed").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def made_up(seed, count):
    r = random.Random(seed)
    rows = []
    for _ in range(count):
        ts = r.randrange(5 * 24) * DAY_MS // 24
        place = ts // (DAY_MS // 24)
        rows.append(("t", r.randrange(3), ts, *((place + r.randrange(-6, 6), None) if r.random() < 0.5 else (None, place + r.randrange(-9, 3)))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_repeated_batches(spark, tmp_path, seed):
    rows = made_up(seed, 160)
    folder, run = str(tmp_path / "w"), judge_batch(str(tmp_path / "w"))
    parts = [rows[:40], rows[30:80], rows[80:], rows[5:20]]  # some rows come twice
    for n, part in enumerate(parts):
        batch = spark.createDataFrame(part, SCHEMA)
        run(batch, n)
        if n == 1:  # the batch is repeated after a failure
            run(batch, n)
        assert found(spark, folder) == in_order([r for p in parts[: n + 1] for r in p])
    sent = sent_alerts(spark, folder)
    assert sent.filter("batch_id = 3").count() == 0  # nothing new in it
    opened = {(r.partition, r.ms) for r in sent.selectExpr("partition", "unix_millis(opened_at) AS ms").collect()}
    assert {a[:2] for a in in_order(rows)} <= opened


def test_restarted_stream(spark, tmp_path):
    rows = sorted(made_up(5, 90), key=lambda r: r[2])
    source, folder, checkpoint = (str(tmp_path / n) for n in ("source", "w", "checkpoint"))
    for part in (rows[:50], rows[50:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            watch_headroom(spark.readStream.schema(SCHEMA).parquet(source), folder, checkpoint)
    assert found(spark, folder) == in_order(rows)
    sent = sent_alerts(spark, folder).select("partition", "opened_at").collect()
    assert len(sent) == len(set(sent)) == len(in_order(rows))
