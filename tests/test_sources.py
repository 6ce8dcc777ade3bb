"""Readers of raw quote files, on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketshock import schemas
from marketshock.sources.csv_files import read_event_files, read_sales_files
from marketshock.sources.wide_quote_files import read_wide_quote_file, read_wide_quotes

D = dt.date

# A made-up two-level-header download: tickers deliberately not in request
# order, two fields, an empty value and a trailing carriage return.
WIDE_FILE = (
    "Price,Adj Close,Adj Close,Close,Close\n"
    "Ticker,ZZZ,AAA,ZZZ,AAA\n"
    "Date,,,,\n"
    "2024-01-03,20.5,,21,11\r\n"
    "2024-01-02,20.1,10.5,20.2,10.6\n"
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_wide_file_columns_are_chosen_by_name(spark, scratch_dir):
    path = _write(scratch_dir, "download.csv", WIDE_FILE)
    adj = read_wide_quote_file(spark, path, "Adj Close")
    assert adj.columns == ["date", "AAA", "ZZZ"]
    assert [tuple(r) for r in adj.collect()] == [(D(2024, 1, 2), 10.5, 20.1),
                                                 (D(2024, 1, 3), None, 20.5)]
    close = read_wide_quote_file(spark, path, "Close")
    assert [tuple(r) for r in close.collect()] == [(D(2024, 1, 2), 10.6, 20.2),
                                                   (D(2024, 1, 3), 11.0, 21.0)]


def test_wide_file_without_the_field_fails(spark, scratch_dir):
    path = _write(scratch_dir, "download.csv", WIDE_FILE)
    with pytest.raises(KeyError):
        read_wide_quote_file(spark, path, "Volume")
    flat = _write(scratch_dir, "flat.csv", "Date,AAA\n2024-01-02,1.0\n")
    with pytest.raises(ValueError):
        read_wide_quote_file(spark, flat, "Close")


def test_wide_files_with_different_column_orders(spark, scratch_dir):
    # Two made-up downloads: the second lists its tickers the other way round.
    folder = os.path.join(scratch_dir, "downloads")
    os.mkdir(folder)
    _write(folder, "a.csv", "Price,Close,Close,Volume\nTicker,AAA,BBB,AAA\n2024-01-02,1,26,900\n")
    _write(folder, "b.csv", "Price,Volume,Close,Close\nTicker,AAA,BBB,AAA\nDate,,,\n2024-01-03,800,27,1\n2024-01-04,,,2\n")
    rows = {(r.date, r.ticker): r.adj_close for r in read_wide_quotes(spark, folder).collect()}
    assert rows == {(D(2024, 1, 2), "AAA"): 1, (D(2024, 1, 2), "BBB"): 26, (D(2024, 1, 3), "AAA"): 1,
                    (D(2024, 1, 3), "BBB"): 27, (D(2024, 1, 4), "AAA"): 2}


def test_event_file_in_two_encodings(spark, scratch_dir):
    # Made-up records of an analyst, with a padded header.
    text = (" event_id ;" + ";".join(schemas.GAME_EVENTS.names[1:]) + "\n"
            'e1;01.02.19;Übisöft;N/A; ;1;"a;b";"two\nlines";None;na;;NaN;null;2019-02-03T00:00:00.000000\n')
    for encoding, mark in (("UTF-8", "\ufeff"), ("ISO-8859-1", "")):
        path = os.path.join(scratch_dir, encoding)
        with open(path, "w", encoding=encoding) as f:
            f.write(mark + text)
        (row,) = read_event_files(spark, path, encoding).collect()
        assert tuple(row)[:13] == ("e1", "01.02.19", "Übisöft", None, " ", "1", "a;b", "two\nlines", None, "na",
                                   None, None, None)
        assert row.recorded_at == dt.datetime(2019, 2, 3)


def test_sales_file_with_several_null_tokens(spark, scratch_dir):
    names = ",".join(schemas.TITLE_SALES.names)
    path = _write(scratch_dir, "sales.csv", f'{names}\n1,"A, B",PS,2013.0,,N/A,0.1,N/A,null,NaN,1.5\n')
    (row,) = read_sales_files(spark, path).collect()
    assert tuple(row) == (1, "A, B", "PS", 2013.0, None, None, 0.1, None, None, None, 1.5)
