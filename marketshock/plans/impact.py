"""What stands between an event and its measured impact: sales, other events, chance and habit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketshock.functions.classify import classify_event_type
from marketshock.functions.text import nan_to_null, normalize_text
from marketshock.operators.windows import add_calendar_sums

#: Returns less than this apart count as equal.
SAME_RETURN = 1e-12


def sales_event_link(events: DataFrame, title_links: DataFrame, title_sales: DataFrame) -> DataFrame:
    """Chart rows of each event's game and the sum of their global sales.

    A game is known by its publisher's ticker and its name, compared without case and
    outer spaces. Sales are added up per game before they meet the events, so many
    events of one game cost one small row. Events without a match have no sales.
    """
    sales = (title_links.join(title_sales.select("sale_rank", "global_sales"), "sale_rank")
             .groupBy(F.col("symbol").alias("ticker"), normalize_text("game", lower=True).alias("game_key"))
             .agg(F.count("*").alias("n_sales_rows"), F.sum(nan_to_null("global_sales")).alias("total_global_sales")))
    return (events.select("event_id", "ticker", "game", normalize_text("game", lower=True).alias("game_key"))
            .join(sales, ["ticker", "game_key"], "left")
            .select("event_id", "ticker", "game", F.coalesce("n_sales_rows", F.lit(0)).alias("n_sales_rows"),
                    "total_global_sales"))


def _day_number(column: str):
    return F.datediff(F.col(column), F.lit("1970-01-01").cast("date"))


def confounded_events(labeled: DataFrame, reach: int = 2) -> DataFrame:
    """Events with another event of the same ticker at most ``reach`` calendar days away.

    Events are counted per ticker and day, and the counts are added up around each
    day, so that busy tickers are never compared event by event.
    """
    dated = labeled.where(F.col("trading_date").isNotNull() & F.col("ticker").isNotNull())
    near = Window.partitionBy("ticker").orderBy(_day_number("trading_date")).rangeBetween(-reach, reach)
    days = (dated.groupBy("ticker", "trading_date").agg(F.count("*").alias("on_day"))
            .withColumn("around", F.sum("on_day").over(near)))
    return (dated.select("event_id", "ticker", "trading_date").join(days, ["ticker", "trading_date"])
            .where(F.col("around") > 1)
            .select("event_id", "ticker", "trading_date", (F.col("around") - 1).alias("n_overlapping"),
                    (F.col("on_day") - 1).alias("n_same_day")))


def expected_event_impact(labeled: DataFrame, gap: int = 2) -> DataFrame:
    """Mean ``CAR_m1_p1`` of the events of the same class at least ``gap`` days earlier.

    Sums per class and day are accumulated over the calendar, so the windows hold one row
    for each day and not one for each event.
    """
    dated = (labeled.where(F.col("trading_date").isNotNull())
             .select("event_id", classify_event_type("event_type").alias("event_class"), "trading_date", "CAR_m1_p1"))
    past = Window.partitionBy("event_class").orderBy(_day_number("trading_date")).rangeBetween(
        Window.unboundedPreceding, -gap)
    days = (dated.groupBy("event_class", "trading_date")
            .agg(F.count("*").alias("n"), F.count("CAR_m1_p1").alias("valued"), F.sum("CAR_m1_p1").alias("total"))
            .select("event_class", "trading_date", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_past"),
                    F.try_divide(F.sum("total").over(past), F.sum("valued").over(past)).alias("expected_car")))
    return (dated.join(days, ["event_class", "trading_date"])
            .select("event_id", "event_class", "trading_date", "n_past", "expected_car", "CAR_m1_p1"))


def expectation_errors(expected: DataFrame) -> DataFrame:
    """Mean squared error of the expected returns and of always expecting zero (one row)."""
    both = expected.where(F.col("expected_car").isNotNull() & F.col("CAR_m1_p1").isNotNull())
    miss = F.col("expected_car") - F.col("CAR_m1_p1")
    return both.agg(F.count("*").alias("n_events"), F.avg(miss * miss).alias("mse_expected"),
                    F.avg(F.col("CAR_m1_p1") * F.col("CAR_m1_p1")).alias("mse_zero"))


def event_placebo_test(labeled: DataFrame, ar_panel: DataFrame) -> DataFrame:
    """How often the ticker's other days moved as much as the event's: ``n_days``, ``n_as_large``, ``p_value``.

    A day's value is the sum of abnormal returns from one day before to one day after.
    Every day is ranked among its ticker's sorted values, whose number is bounded by the
    calendar, before the events meet it; so both the values and the events are worked out once.
    """
    sums = add_calendar_sums(ar_panel.where(F.col("ticker").isNotNull()), "AR", "ticker", "date", {"total": (-1, 1)})
    days = sums.select("ticker", "date", F.abs("total").alias("size"))
    # Days with at least this size, less the rounding allowance, the day itself included.
    as_large = F.expr("count(*) OVER (PARTITION BY ticker ORDER BY size DESC "
                      f"RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_RETURN!r}D FOLLOWING)")
    counts = days.select("ticker", F.col("date").alias("trading_date"), (as_large - 1).alias("n_as_large"),
                         (F.count("*").over(Window.partitionBy("ticker")) - 1).alias("n_days"))
    return (labeled.where(F.col("trading_date").isNotNull())
            .select("event_id", "ticker", "trading_date", "CAR_m1_p1").join(counts, ["ticker", "trading_date"])
            .select("event_id", "ticker", "trading_date", "CAR_m1_p1", "n_days", "n_as_large",
                    ((F.col("n_as_large") + 1) / (F.col("n_days") + 1)).alias("p_value")))


def event_episodes(labeled: DataFrame, ar_panel: DataFrame, reach: int = 1) -> DataFrame:
    """Joint episodes of events of a ticker whose windows of ``reach`` days to each side share a day.

    Each has one abnormal return, summed over its days once however many windows cover them. Events
    are counted per ticker and day first, so a ticker's windows hold one row for each day.
    """
    series = Window.partitionBy("ticker").orderBy("trading_date")
    apart = F.datediff("trading_date", F.lag("trading_date").over(series)) > 2 * reach
    episodes = (labeled.where(F.col("trading_date").isNotNull()).groupBy("ticker", "trading_date").agg(F.count("*").alias("n"))
                .withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("episode", F.sum("starts").over(series))
                .groupBy("ticker", "episode").agg(F.date_sub(F.min("trading_date"), reach).alias("start_date"),
                                                  F.date_add(F.max("trading_date"), reach).alias("end_date"),
                                                  F.sum("n").alias("n_events")))
    days = episodes.select("ticker", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    returns = (days.join(ar_panel.select("ticker", "date", "AR"), ["ticker", "date"])
               .groupBy("ticker", "start_date").agg(F.sum("AR").alias("car")))
    return (episodes.join(returns, ["ticker", "start_date"], "left")
            .select("ticker", "start_date", "end_date", "n_events", F.coalesce("car", F.lit(0.0)).alias("car")))


def rival_response(labeled: DataFrame, ar_panel: DataFrame, market: str, reach: int = 1) -> DataFrame:
    """Mean abnormal return of all other tickers around each event.

    Returns are summed up once per day with events for all tickers together; an event's own
    ticker is then taken off, so events are never paired with their rivals.
    """
    dated = labeled.where(F.col("trading_date").isNotNull())
    days = F.broadcast(dated.select("trading_date").distinct())  # bounded by the calendar
    near = F.explode(F.sequence(F.date_sub("date", reach), F.date_add("date", reach)))
    moves = (ar_panel.where(F.col("AR").isNotNull() & (F.col("ticker") != market))
             .select("ticker", "AR", near.alias("trading_date")).join(days, "trading_date", "left_semi")
             .groupBy("ticker", "trading_date").agg(F.sum("AR").alias("own")))
    together = moves.groupBy("trading_date").agg(F.sum("own").alias("total"), F.count("*").alias("n"))
    n_rivals = F.coalesce("n", F.lit(0)) - F.col("own").isNotNull().cast("int")
    return (dated.select("event_id", "ticker", "trading_date", "CAR_m1_p1")
            .join(moves, ["ticker", "trading_date"], "left").join(F.broadcast(together), "trading_date", "left")
            .withColumn("n_rivals", n_rivals)
            .select("event_id", "ticker", "trading_date", "CAR_m1_p1", "n_rivals",
                    F.when(F.col("n_rivals") > 0, (F.col("total") - F.coalesce("own", F.lit(0.0))) / F.col("n_rivals"))
                    .alias("rival_car")))
