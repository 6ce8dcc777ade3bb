"""Streams that deliver batches out of order and twice end in the batch results."""

from __future__ import annotations

import datetime
import os
import random
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from marketshock import jobs, schemas
from marketshock.plans import events as ev
from marketshock.plans import prices as pr
from marketshock.plans import run
from marketshock.plans import study as st
from marketshock.sources import quotes as qs
from marketshock.sources.tables import StudyTables
from marketshock.streaming import events as se
from marketshock.streaming import quotes as sq
from marketshock.streaming import sinks
from frames import assert_same_rows


def _write_in_order(table, key: str, groups: int, folder: str, seed: int) -> None:
    """Split ``table`` into files by ``key`` and write them shuffled, one group twice."""
    os.makedirs(folder, exist_ok=True)
    values = sorted(set(table.column(key).to_pylist()), key=str)
    chunks = [values[i::groups] for i in range(groups)]
    order = list(range(groups))
    random.Random(seed).shuffle(order)
    order.append(order[0])  # a replayed delivery of the first file sent
    for n, i in enumerate(order):
        wanted = pa.array(chunks[i], table.column(key).type)
        part = table.filter(pc.is_in(table.column(key), value_set=wanted))
        pq.write_table(part, os.path.join(folder, f"part-{n:03d}.parquet"))
        time.sleep(0.01)  # distinct modification times keep the delivery order


def test_quote_stream_matches_batch(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "quotes_in")
    _write_in_order(pq.read_table(os.path.join(odd, "quotes.parquet")), "batch_id", 6, src, 11)
    t = StudyTables(spark, odd)
    out = os.path.join(scratch_dir, "quote_stream")
    sq.run_quote_stream(spark, src, t.listings, out, files_per_batch=1).awaitTermination()

    current = qs.current_quotes(t.quotes, t.listings)
    want_panel = current.select(current.trade_date.alias("date"), current.symbol.alias("ticker"),
                                "adj_close")
    got_panel = sq.read_stream_panel(spark, out)
    assert_same_rows([tuple(r) for r in got_panel.collect()],
                     [tuple(r) for r in want_panel.collect()], tol=0, context="panel")

    want_returns = pr.return_panel(want_panel)
    got_returns = sq.read_stream_returns(spark, out)
    assert_same_rows([tuple(r) for r in got_returns.collect()],
                     [tuple(r) for r in want_returns.collect()], tol=1e-12, context="returns")

    # A restart with no new files changes nothing.
    sq.run_quote_stream(spark, src, t.listings, out, files_per_batch=1).awaitTermination()
    again = sq.read_stream_panel(spark, out)
    assert again.count() == want_panel.count()


def test_event_stream_matches_batch(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "events_in")
    _write_in_order(pq.read_table(os.path.join(odd, "game_events.parquet")), "recorded_at", 5,
                    src, 5)
    t = StudyTables(spark, odd)
    returns = jobs.return_panel(spark, odd)
    out = os.path.join(scratch_dir, "event_stream")
    se.run_event_stream(spark, src, t.listings, returns, out, files_per_batch=1,
                        buckets=4).awaitTermination()

    want = (st.aligned_events(ev.ingest_events(t.game_events, t.listings), returns)
            .select(*se.ALIGNED_STREAM_COLUMNS))
    got = se.read_stream_aligned(spark, out)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()],
                     tol=0, context="aligned")
    current = se.read_current_events(spark, out)
    want_current = ev.current_event_records(t.game_events)
    assert_same_rows([tuple(r) for r in current.collect()],
                     [tuple(r) for r in want_current.collect()], tol=0, context="current")


def test_replayed_micro_batch_changes_nothing(spark, odd, scratch_dir):
    t = StudyTables(spark, odd)
    out = os.path.join(scratch_dir, "replay")
    tables = sq.QuoteStreamTables(out)
    sq.merge_quote_batch(spark, t.quotes, t.listings, tables, 0)
    panel = sorted(tuple(r) for r in sq.read_stream_panel(spark, out).collect())
    returns = [tuple(r) for r in sq.read_stream_returns(spark, out).collect()]
    # Micro-batch 0 runs again, as after a failure before its progress was saved.
    sq.merge_quote_batch(spark, t.quotes, t.listings, tables, 0)
    assert sorted(tuple(r) for r in sq.read_stream_panel(spark, out).collect()) == panel
    assert_same_rows([tuple(r) for r in sq.read_stream_returns(spark, out).collect()], returns,
                     tol=0, context="replay")
    # The same rows delivered by a later micro-batch change no current value.
    sq.merge_quote_batch(spark, t.quotes, t.listings, tables, 1)
    log = spark.read.parquet(tables.current)
    assert log.where(log["_version"] == 1).count() == 0


def test_a_change_recomputes_its_own_tickers_returns(spark, scratch_dir):
    listings = spark.createDataFrame([], schemas.LISTINGS)
    day, loaded = datetime.date, datetime.datetime

    def quotes(batch: int, *closes: tuple[str, int, float]):
        rows = [(batch, loaded(2021, 1, batch), s, day(2020, 3, d), None, None, None, None, c, None)
                for s, d, c in closes]
        return spark.createDataFrame(rows, "batch_id long, loaded_at timestamp, symbol string, trade_date date,"
                                           "open double, high double, low double, close double, adj_close double,"
                                           "volume long")

    batches = [quotes(1, *[(s, d, 10.0 + d) for s in ("^GIX", "AAA", "BBB") for d in (2, 3, 4)]),
               quotes(2, ("AAA", 3, 20.0)), quotes(3, ("^GIX", 3, 30.0))]
    tables = sq.QuoteStreamTables(os.path.join(scratch_dir, "changes"))
    written = []
    for version, batch in enumerate(batches):
        sq.merge_quote_batch(spark, batch, listings, tables, version)
        log = spark.read.parquet(tables.returns)
        written.append({(r.ticker, r.date.day) for r in log.where(log["_version"] == version).collect()})
    assert written[1] == {("AAA", 3), ("AAA", 4)}
    assert written[2] == {(s, d) for s in ("^GIX", "AAA", "BBB") for d in (3, 4)}
    panel = sq.read_stream_panel(spark, tables.out_dir)
    assert_same_rows([tuple(r) for r in sq.read_stream_returns(spark, tables.out_dir).collect()],
                     [tuple(r) for r in pr.return_panel(panel).collect()], tol=1e-12)


def test_upsert_jobs_keep_their_table(spark, odd, scratch_dir):
    # Records arrive in two files; each run merges the new ones into the table of the run before.
    data = os.path.join(scratch_dir, "arriving")
    spark.read.parquet(f"{odd}/listings.parquet").write.parquet(f"{data}/listings.parquet")
    sources = {"quotes": ("loaded_at", jobs.quote_upsert), "game_events": ("recorded_at", jobs.event_upsert)}
    for name, (time_column, job) in sources.items():
        records = spark.read.parquet(f"{odd}/{name}.parquet")
        middle = records.selectExpr(f"percentile_approx({time_column}, 0.5)").first()[0]
        late = records[time_column] > middle
        for part in (records.where(late), records.where(~late)):  # the newer file comes first
            part.coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
            job(spark, data)
        t = StudyTables(spark, data)
        expected = (qs.current_quotes(t.quotes, t.listings) if name == "quotes"
                    else ev.current_event_records(t.game_events))
        found = job(spark, data)
        assert found.columns == expected.columns
        assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()], tol=0)


def test_log_upsert_keeps_latest_and_ignores_own_version(spark, scratch_dir):
    from marketshock.streaming.sinks import current_rows, upsert

    path = os.path.join(scratch_dir, "log")
    schema = "k string, t int, v double, p int"
    first = spark.createDataFrame([("a", 1, 1.0, 0), ("b", 1, None, 0)], schema)
    changed = upsert(spark, first, path, ["k"], ["t"], "p", version=0)
    assert changed.count() == 2
    # Same values again (b's null included) change nothing; an older record of
    # a never wins; a newer record of b replaces its null.
    second = spark.createDataFrame([("a", 0, 9.0, 0), ("b", 1, None, 0), ("b", 2, 5.0, 0)],
                                   schema)
    changed = upsert(spark, second, path, ["k"], ["t"], "p", version=1)
    assert [tuple(r) for r in changed.collect()] == [("b", 2, 5.0, 0)]
    cols = ["k", "t", "v", "p"]
    now = {r.k: (r.t, r.v) for r in current_rows(spark, path, ["k"], cols).collect()}
    assert now == {"a": (1, 1.0), "b": (2, 5.0)}
    # Version 1 replayed: compared with the log before version 1, so it appends
    # the same change again, which reads as one row.
    changed = upsert(spark, second, path, ["k"], ["t"], "p", version=1)
    assert [tuple(r) for r in changed.collect()] == [("b", 2, 5.0, 0)]
    assert current_rows(spark, path, ["k"], cols).count() == 2
    before = {r.k: (r.t, r.v) for r in
              current_rows(spark, path, ["k"], cols, before_version=1).collect()}
    assert before == {"a": (1, 1.0), "b": (1, None)}


def test_stream_jobs_go_on_where_they_stopped(spark, odd, scratch_dir):
    # The quotes arrive in two files; the second run must read only the new one.
    data = os.path.join(scratch_dir, "data")
    for name in ("quote_lines", "listings", "game_events"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    middle = quotes.agg({"batch_id": "avg"}).first()[0]
    for part in (quotes.where(quotes.batch_id <= middle), quotes.where(quotes.batch_id > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{data}/quotes.parquet")
        found = jobs.quote_stream_panel(spark, data)
        arrived = spark.read.parquet(f"{data}/quotes.parquet")
        expected = pr.price_panel(arrived, spark.createDataFrame([], schemas.QUOTE_LINES),
                                      spark.read.parquet(f"{data}/listings.parquet"))
        assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])
    log = f"{run.work_dir(spark, data)}/streams/panel"
    sources = [os.path.join(folder, f) for folder, _, files in os.walk(log) for f in files
               if os.path.basename(os.path.dirname(folder)) == "sources" and f.isdigit()]
    assert [open(s).read().count('"path"') for s in sorted(sources)] == [1, 1]


def test_compaction_keeps_what_readers_see(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "log"), "k string, v int, at int, part int"
    columns = ["k", "v", "at", "part"]

    def put(rows, version):
        sinks.upsert(spark, spark.createDataFrame(rows, schema), path, ["k"], ["at"], "part", version)

    def seen():
        return sorted((tuple(r) for r in sinks.current_rows(spark, path, ["k"], columns).collect()), key=str)

    assert not sinks.compact(spark, path, ["k"], "part")
    put([("a", 1, 1, 0), ("b", 1, 1, 1), (None, 1, 1, 1)], 0)
    assert not sinks.compact(spark, path, ["k"], "part")
    put([("a", 2, 2, 0), ("c", None, 2, 1)], 1)
    put([("b", 3, 3, 1)], 2)
    before = seen()
    assert not sinks.compact(spark, path, ["k"], "part", every=3)
    assert sinks.compact(spark, path, ["k"], "part", every=2)
    assert seen() == before
    rows, end = sinks._compacted(spark, path)
    assert end == 2 and rows.count() == 4

    put([("b", 3, 3, 1)], 2)  # the newest micro-batch once more, as after a failure
    assert seen() == before
    put([("a", 9, 1, 0), ("d", 4, 4, 0)], 3)  # an old record of a, which must not come back
    want = sorted([*before, ("d", 4, 4, 0)], key=str)
    assert seen() == want
    assert sinks.compact(spark, path, ["k"], "part") and seen() == want


def test_a_stream_goes_on_after_compaction(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "quotes_in")
    quotes = pq.read_table(os.path.join(odd, "quotes.parquet"))
    half = quotes.num_rows // 2
    _write_in_order(quotes.slice(0, half), "batch_id", 2, src, 3)
    t, out = StudyTables(spark, odd), os.path.join(scratch_dir, "stream")
    sq.run_quote_stream(spark, src, t.listings, out).awaitTermination()
    assert sq.compact_quote_tables(spark, out) == 3
    pq.write_table(quotes.slice(half), os.path.join(src, "later.parquet"))
    sq.run_quote_stream(spark, src, t.listings, out).awaitTermination()
    panel = (qs.current_quotes(t.quotes, t.listings)
             .selectExpr("trade_date AS date", "symbol AS ticker", "adj_close"))
    assert_same_rows([tuple(r) for r in sq.read_stream_panel(spark, out).collect()],
                     [tuple(r) for r in panel.collect()], tol=0, context="panel")
    returns = pr.return_panel(panel)
    assert_same_rows([tuple(r) for r in sq.read_stream_returns(spark, out).collect()],
                     [tuple(r) for r in returns.collect()], tol=1e-12, context="returns")
