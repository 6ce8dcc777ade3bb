"""Game sales and release statistics: cleaning and profiles.

The sales chart lists unit sales per title and platform. The study keeps
recent titles of listed publishers; the profiles show how much of the chart
each cleaning step removes and how complete the raw columns are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketshock.functions.dates import release_year
from marketshock.functions.text import MISSING_TOKENS
from marketshock.operators.stats import describe, null_profile, step_funnel

#: First release year kept by the sales cleaning.
MIN_YEAR = 2013

SALES_COLUMNS = ["Name", "Year", "Publisher", "Global_Sales"]
REGIONS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def listed_publishers(listings: DataFrame) -> DataFrame:
    """Distinct publisher names of listed stocks (reference data, a few hundred rows)."""
    return (listings.where((F.col("kind") == "stock") & F.col("publisher").isNotNull())
            .select(F.col("publisher").alias("_listed_publisher")).distinct())


def _with_listed_flag(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Sales rows with ``_listed``: the publisher exactly equals a listed publisher.

    A left join against the distinct listed names keeps every sales row once,
    so the funnel and the cleaning see the same flag.
    """
    pubs = listed_publishers(listings)
    joined = sales.join(pubs, F.col("publisher") == F.col("_listed_publisher"), "left")
    return joined.withColumn("_listed", F.col("_listed_publisher").isNotNull()).drop(
        "_listed_publisher")


def clean_sales(sales: DataFrame, listings: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Recent sales rows of listed publishers as ``Name, Year, Publisher, Global_Sales``.

    Steps, in order: year at or after ``min_year`` (null and NaN fail); the
    publisher exactly equals a listed stock's publisher; project the four
    columns; drop rows with a null or NaN among them. Repeated titles stay.
    """
    recent = sales.where(_usable("year") & (F.col("year") >= min_year))
    listed = recent.join(listed_publishers(listings),
                         F.col("publisher") == F.col("_listed_publisher"), "left_semi")
    projected = listed.select(F.col("title").alias("Name"),
                              F.col("year").cast("int").alias("Year"),
                              F.col("publisher").alias("Publisher"),
                              F.col("global_sales").alias("Global_Sales"))
    complete = (F.col("Name").isNotNull() & F.col("Year").isNotNull()
                & F.col("Publisher").isNotNull() & _usable("Global_Sales"))
    return projected.where(complete)


def sales_filter_funnel(sales: DataFrame, listings: DataFrame,
                        min_year: int = MIN_YEAR) -> DataFrame:
    """Rows left after each cleaning step of ``clean_sales``, from one pass."""
    flagged = _with_listed_flag(sales, listings)
    steps = [
        ("min_year", _usable("year") & (F.col("year") >= min_year)),
        ("listed_publisher", F.col("_listed")),
        ("complete", F.col("title").isNotNull() & F.col("publisher").isNotNull()
         & _usable("global_sales")),
    ]
    return step_funnel(flagged, steps)


def sales_publisher_counts(cleaned: DataFrame) -> DataFrame:
    """Rows and total global sales per publisher of the cleaned sales."""
    return cleaned.groupBy("Publisher").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.sum("Global_Sales").alias("total_global_sales"))


def sales_by_publisher_year(cleaned: DataFrame) -> DataFrame:
    """Rows and total global sales per publisher and release year."""
    return cleaned.groupBy("Publisher", "Year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("Global_Sales").alias("total_global_sales"))


def sales_describe(cleaned: DataFrame) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of global sales."""
    return describe(cleaned, "Global_Sales")


def sales_null_profile(sales: DataFrame) -> DataFrame:
    """Missing values per column of the raw sales chart (null, NaN or a missing token)."""
    return null_profile(sales, missing_tokens=MISSING_TOKENS, nan_is_missing=True)


def sales_year_coverage(sales: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Year range, rows without a usable year and rows from ``min_year`` on."""
    ok = _usable("year")
    y = F.when(ok, F.col("year"))
    return sales.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.min(y).cast("int").alias("min_year"),
                     F.max(y).cast("int").alias("max_year"),
                     F.count_if(~ok).alias("n_no_year"),
                     F.count_if(ok & (F.col("year") >= min_year)).alias(f"n_from_{min_year}"))


def sales_region_mismatch(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose global sales differ from the sum of the regions by more than ``tolerance``."""
    complete = _usable("global_sales")
    for r in REGIONS:
        complete = complete & _usable(r)
    regional = sum((F.col(r) for r in REGIONS[1:]), F.col(REGIONS[0]))
    return (sales.where(complete)
            .select("sale_rank", "global_sales", regional.alias("regional_sum"))
            .withColumn("difference", F.col("global_sales") - F.col("regional_sum"))
            .where(F.abs("difference") > tolerance))


def release_year_viability(releases: DataFrame, cutoff: int = MIN_YEAR) -> DataFrame:
    """Year range of parsed release dates and how many reach ``cutoff``.

    The verdict follows from the counts: the data is viable for the study
    when ``n_at_or_after_cutoff`` is positive.
    """
    y = release_year("release_date")
    return releases.select(y.alias("_y")).agg(
        F.min("_y").alias("min_year"), F.max("_y").alias("max_year"),
        F.count("_y").alias("n_parsed"), F.count_if(F.col("_y").isNull()).alias("n_unparsed"),
        F.count_if(F.col("_y") >= cutoff).alias("n_at_or_after_cutoff"))


def events_null_profile(game_events: DataFrame) -> DataFrame:
    """Missing values per column of the raw event records (null or a missing token)."""
    return null_profile(game_events, missing_tokens=MISSING_TOKENS)
