"""Declared schemas of the input tables and of the study's main outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, DT, L, I, TS = StringType(), DoubleType(), DateType(), LongType(), IntegerType(), TimestampType()

QUOTES = _struct(("batch_id", L), ("symbol", S), ("trade_date", DT), ("open", D), ("high", D),
                 ("low", D), ("close", D), ("adj_close", D), ("volume", L), ("loaded_at", TS))

QUOTE_LINES = _struct(("file_name", S), ("line_no", I), ("line", S))

LISTINGS = _struct(("symbol", S), ("publisher", S), ("company", S), ("alias_of", S), ("kind", S),
                   ("exchange", S), ("currency", S), ("listed_on", DT), ("delisted_on", DT))

GAME_EVENTS = _struct(("event_id", S), ("event_date", S), ("publisher", S), ("ticker", S),
                      ("studio", S), ("is_flagship_studio", S), ("game", S), ("franchise", S),
                      ("event_type", S), ("sentiment", S), ("impact_expectation_manual", S),
                      ("source_url", S), ("notes", S), ("recorded_at", TS))

TITLE_SALES = _struct(("sale_rank", L), ("title", S), ("platform", S), ("year", D), ("genre", S),
                      ("publisher", S), ("na_sales", D), ("eu_sales", D), ("jp_sales", D),
                      ("other_sales", D), ("global_sales", D))

TITLE_LINKS = _struct(("sale_rank", L), ("symbol", S), ("game", S))

RELEASE_STATS = _struct(("release_id", L), ("title", S), ("platform", S), ("developer", S),
                        ("release_date", S), ("metascore", I), ("user_score", D),
                        ("units_shipped", L))

INDEX_CLOSES = _struct(("trade_date", DT), ("GIX", D), ("GVX", D), ("GTX", D), ("HWX", D),
                       ("OLDX", D))

PRICE_PANEL = _struct(("date", DT), ("ticker", S), ("adj_close", D))

#: Column order of the event tables, as each stage extends the previous one.
EVENT_COLUMNS = ["event_id", "event_date", "publisher", "ticker", "studio", "is_flagship_studio",
                 "game", "franchise", "event_type", "sentiment", "impact_expectation_manual",
                 "source_url", "notes", "recorded_at"]

ALIGNED_COLUMNS = ["event_id", "event_date", "trading_date", "ticker", "publisher", "studio",
                   "is_flagship_studio", "game", "franchise", "event_type", "sentiment",
                   "impact_expectation_manual", "adj_close", "return", "market_return"]

CAR_COLUMNS = ALIGNED_COLUMNS + ["AR_event", "CAR_m1_p1", "CAR_m5_p5"]

LABELED_COLUMNS = CAR_COLUMNS + ["CAR_0_1", "CAR_0_3", "CAR_0_5", "impact_label"]
