"""Message commands and anchored photo batches. Senders and texts are made up for the tests."""

import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillroll.operators import chat as Ch
from tillroll.plans.chat import apply_corrections, posting_summary, resolve_approvals
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.approvals_stream import approvals_stream

T0 = datetime(2026, 4, 1, 12, 0, 0)


def messages(spark, rows):
    return spark.createDataFrame(
        [(i, s, T0 + timedelta(seconds=sec), body, ["m"] if photo else []) for i, (s, sec, body, photo) in
         enumerate(rows)],
        "msg_seq bigint, sender string, received_at timestamp_ntz, body string, media array<string>")


def test_commands(spark):
    rows = [("a", 0, "date 6.4.26", False), ("a", 1, "total €62,47", False), ("a", 2, "total 1,250.00", False),
            ("a", 3, "YES", False), ("a", 4, "yes please", False), ("a", 5, "supplier Green Farm", False),
            ("a", 6, "date 1/2/70", False)]
    out = {r["msg_seq"]: r for r in Ch.classify_messages(messages(spark, rows)).collect()}
    assert out[0]["kind"] == "correction" and out[0]["date_value"] == date(2026, 4, 6)
    assert out[1]["total_value"] == Decimal("62.47")
    assert out[2]["kind"] == "correction" and out[2]["total_value"] is None
    assert out[3]["kind"] == "confirm" and out[4]["kind"] == "other"
    assert out[5]["text_value"] == "Green Farm"
    assert out[6]["date_value"] == date(1970, 2, 1)


def test_batches_are_anchored_at_the_first_photo(spark):
    rows = [("a", 0, None, True), ("a", 120, None, True), ("a", 240, None, True),
            ("b", 0, None, True), ("b", 180, None, True),
            ("c", 0, None, True), ("c", 10, "yes", False), ("c", 20, None, True)]
    cl = Ch.classify_messages(messages(spark, rows))
    got = Ch.batch_submissions(cl).collect()
    starts = {}
    for r in got:
        starts.setdefault(r["sender"], set()).add(r["batch_start"])
    assert len(starts["a"]) == 2 and len(starts["b"]) == 2 and len(starts["c"]) == 2
    status = {(r["sender"], r["batch_start"]): r["status"] for r in Ch.resolve_approvals(cl, Ch.batch_submissions(cl)).collect()}
    assert status[("c", T0)] == "confirmed"
    assert status[("c", T0 + timedelta(seconds=20))] == "open"
    assert status[("a", T0)] == "superseded"


def plain_loop(messages):
    """Each photo's batch start and each batch's end, from messages (seq, sender, seconds, kind) taken one by one."""
    start_of, batches, current = {}, {}, {}
    for seq, sender, at, kind in sorted(messages, key=lambda m: (m[1], m[2], m[0])):
        batch = current.get(sender)
        if kind == "media":
            if batch is None or at >= batch[1] + 180:
                if batch:
                    batches[batch][1] = "superseded"
                batch = current[sender] = (sender, at, seq)
                batches[batch] = [0, "open", None]
            batches[batch][0] += 1
            start_of[seq] = batch[1]
        elif batch:
            batches[batch][1:] = [{"yes": "confirmed", "no": "cancelled"}[kind], at]
            del current[sender]
    return start_of, {(sender, T0 + timedelta(seconds=at), photos, status, end if end is None else T0 + timedelta(seconds=end))
                      for (sender, at, _), (photos, status, end) in batches.items()}


def random_chat(size, seed):
    rng = random.Random(seed)
    at, rows = {"a": 0, "b": 0}, []
    for seq in range(size):
        sender = rng.choice("aaab")
        at[sender] += rng.choice([0, 1, 60, 100, 170, 180, 50_000])
        rows.append((seq, sender, at[sender], rng.choice(["media"] * 8 + ["yes", "no"])))
    return rows


def test_batches_and_approvals_equal_a_plain_loop(spark):
    rows = random_chat(600, 2)
    df = messages(spark, [(s, at, None if kind == "media" else kind, kind == "media") for _, s, at, kind in rows])
    cl = Ch.classify_messages(df)
    batches = Ch.batch_submissions(cl)
    start_of, expected = plain_loop(rows)
    assert {r["msg_seq"]: r["batch_start"] for r in batches.collect()} == {seq: T0 + timedelta(seconds=at) for seq, at in start_of.items()}
    columns = ["sender", "batch_start", "photos", "status", "resolved_at"]
    assert {tuple(r) for r in Ch.resolve_approvals(cl, batches).select(columns).collect()} == expected


def test_stream_agrees_with_the_batch_after_restarts_and_late_messages(spark, scratch):
    root, store = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    rows = random_chat(120, 5)
    random.Random(1).shuffle(rows)
    for part in (rows[:40], rows[40:80], rows[70:]):  # ten messages are delivered twice
        raw = [(seq, f" {s}", T0 + timedelta(seconds=at), None if kind == "media" else kind, str(int(kind == "media")), ["m"]) for seq, s, at, kind in part]
        spark.createDataFrame(raw, SCHEMAS["chat_messages"]).coalesce(1).write.mode("append").parquet(f"{root}/chat_messages.parquet")
        got = approvals_stream(spark, root, store)
    assert {tuple(r) for r in got.collect()} == plain_loop(rows)[1]


def test_later_steps_read_stored_batches_not_the_messages_again(spark, small):
    for job in (posting_summary, apply_corrections, resolve_approvals):
        assert not [name for name in job(spark, small).inputFiles() if "chat_messages" in name]
