"""Alerts on a stream of quotes, and streams whose files change."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows
from marketshock import jobs, schemas
from marketshock.streaming import quotes as sq


def expected_alerts(returns) -> list[tuple]:
    """Alerts of return rows by a plain loop."""
    series: dict[str, list] = {}
    for r in returns.collect():
        if r["return"] is not None:
            series.setdefault(r.ticker, []).append((r.date, r["return"]))
    alerts = []
    for ticker, rows in series.items():
        square = before = None
        for date, value in sorted(rows):
            square = before if square is None else 0.94 * square + 0.06 * before
            if square and abs(value) > 3 * square ** 0.5:
                alerts.append((ticker, date, value, square ** 0.5))
            before = value * value
    return alerts


def test_alerts_follow_restated_quotes(spark, scratch_dir):
    listings = spark.createDataFrame([], schemas.LISTINGS)
    random = np.random.default_rng(2)

    def quotes(batch: int, closes: dict[tuple[str, int], float]):
        rows = [{"batch_id": batch, "loaded_at": dt.datetime(2021, 1, batch), "symbol": s, "adj_close": float(c),
                 "trade_date": dt.date(2020, 1, 1) + dt.timedelta(days=d)} for (s, d), c in closes.items()]
        return spark.createDataFrame(rows, schemas.QUOTES)

    prices = {(s, d): 100 + random.normal() for s in ("AAA", "BBB", "^GIX") for d in range(60)}
    prices["AAA", 40] = 150  # an error that the second batch puts right
    tables = sq.QuoteStreamTables(os.path.join(scratch_dir, "alerts"))
    seen = []
    for version, batch in enumerate([quotes(1, prices), quotes(2, {("AAA", 40): 100.5, ("BBB", 30): 70}), quotes(1, prices)]):
        for _ in range(2):  # the second time as after a failure
            sq.merge_quote_batch(spark, batch, listings, tables, version, with_alerts=True)
            found = [tuple(r) for r in sq.read_alerts(spark, tables.out_dir).collect()]
            assert_same_rows(found, expected_alerts(sq.read_stream_returns(spark, tables.out_dir)))
        seen.append({(t, d.toordinal() - dt.date(2020, 1, 1).toordinal()) for t, d, *_ in found})
    assert ("AAA", 40) in seen[0] and ("AAA", 40) not in seen[1] and ("BBB", 30) in seen[1] and seen[1] == seen[2]


def test_alert_job_covers_the_table(spark, odd, scratch_dir):
    found = [tuple(r) for r in jobs.return_alerts(spark, odd, f"{scratch_dir}/a").collect()]
    assert found
    assert_same_rows(found, expected_alerts(jobs.quote_stream_returns(spark, odd, f"{scratch_dir}/r")))


@pytest.mark.parametrize("table,job", [
    ("quotes", jobs.quote_upsert), ("quotes", jobs.quote_stream_returns), ("game_events", jobs.event_upsert),
    ("quotes", jobs.event_stream_alignment)])
def test_rewritten_files_are_read_again(spark, odd, scratch_dir, table, job):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    for name in ("quotes", "quote_lines", "listings", "game_events"):
        shutil.copyfile(f"{odd}/{name}.parquet", f"{data}/{name}.parquet")
    whole = pq.read_table(f"{data}/{table}.parquet")
    pq.write_table(whole.slice(0, whole.num_rows // 2), f"{data}/{table}.parquet")
    first = job(spark, data, f"{scratch_dir}/out").collect()
    pq.write_table(whole, f"{data}/{table}.parquet")
    again = [tuple(r) for r in job(spark, data, f"{scratch_dir}/out").collect()]
    fresh = [tuple(r) for r in job(spark, data, f"{scratch_dir}/fresh").collect()]
    assert_same_rows(again, fresh)
    assert sorted(map(str, first)) != sorted(map(str, fresh))
