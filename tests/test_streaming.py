"""Incremental jobs: stop, restart, late rows, and equality with one batch."""

import os

import pyarrow.parquet as pq

from tidemark.plans import fraud
from tidemark.streaming.jobs import (
    daily_unit_counts,
    start_daily_unit_counts,
    start_state_profile,
    state_profile,
)

from .compare import duck, multiset


def _split_parquet(src, folder, parts):
    """Write the table's rows, in stored order, as ``parts`` files."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_award_stream_with_restart_equals_batch(spark, medium, scratch):
    # Files arrive in stored row order, which keeps judgment times within the
    # accepted lateness, so the incremental result must equal one batch.
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    files = _split_parquet(os.path.join(medium, "award_winners.parquet"), staged, 6)
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        query = start_daily_unit_counts(spark, incoming, log, checkpoint, files_per_trigger=1)
        query.awaitTermination()
    got = daily_unit_counts(spark, log).collect()
    _, expected = duck(medium, """
        SELECT CAST(last_judgment_at AS DATE), award, count(*), count(DISTINCT unit_id)
        FROM award_winners WHERE last_judgment_at IS NOT NULL GROUP BY 1, 2""")
    assert multiset(got) == multiset(expected)


def test_award_stream_accepts_late_rows(spark, scratch):
    import datetime

    incoming = os.path.join(scratch, "late")
    os.makedirs(incoming)
    schema_rows = []
    t0 = datetime.datetime(2024, 3, 1, 12, 0)
    for i, offset_days in enumerate([0, 30, -4]):  # the last row is 34 days behind the newest
        schema_rows.append((i, t0 + datetime.timedelta(days=offset_days)))
    from tidemark.sources.schemas import AWARD_WINNERS

    names = [f.name for f in AWARD_WINNERS.fields]
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    for i, (unit, ts) in enumerate(schema_rows):
        values = {n: None for n in names}
        values.update(unit_id=unit, last_judgment_at=ts, award="Best Director", golden=False,
                      unit_state="finalized", trusted_judgments=3, biourl="u", movie="m", person="p")
        df = spark.createDataFrame([tuple(values[n] for n in names)], AWARD_WINNERS)
        staging = os.path.join(scratch, f"stage{i}")
        df.coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.link(os.path.join(staging, part), os.path.join(incoming, f"batch{i}.parquet"))
        query = start_daily_unit_counts(spark, incoming, log, checkpoint)
        query.awaitTermination()
    days = sorted((str(r.judgment_day), r.rows) for r in daily_unit_counts(spark, log).collect())
    assert days == [("2024-02-26", 1), ("2024-03-01", 1), ("2024-03-31", 1)]


def test_state_profile_stream_with_restart(spark, odd, scratch):
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    files = _split_parquet(os.path.join(odd, "card_accounts.parquet"), staged, 5)
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    for batch in (files[:2], files[2:]):
        for f in reversed(batch):
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        start_state_profile(spark, incoming, log, checkpoint, files_per_trigger=2).awaitTermination()
    # A rerun with nothing new adds nothing.
    start_state_profile(spark, incoming, log, checkpoint).awaitTermination()
    got = state_profile(spark, log).collect()
    _, expected = duck(odd, """
        SELECT state, count(*), count(*) FILTER (WHERE fraudRisk = 1), CAST(sum(balance) AS BIGINT),
               count(balance), avg(balance) FROM card_accounts GROUP BY state""")
    assert multiset(got) == multiset(expected)
    assert sum(r.accounts for r in got) == fraud.card_accounts(spark, odd).count()


def test_replayed_batch_keeps_latest_values(spark, scratch):
    from tidemark.streaming.batch_log import batch_log_writer, latest_per_key
    from tidemark.streaming.jobs import STATE_PROFILE_SCHEMA

    log = os.path.join(scratch, "log")
    write = batch_log_writer(log)
    first = spark.createDataFrame([(5, 2, 1, 300, 2), (7, 1, 0, None, 0)], STATE_PROFILE_SCHEMA)
    second = spark.createDataFrame([(5, 3, 1, 450, 3)], STATE_PROFILE_SCHEMA)
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same batch replayed after a failure
    rows = sorted(tuple(r) for r in latest_per_key(spark, log, STATE_PROFILE_SCHEMA, ["state"]).collect())
    assert rows == [(5, 3, 1, 450, 3), (7, 1, 0, None, 0)]
