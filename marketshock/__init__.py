"""Event studies of share prices on Spark.

Measures how dated events (game launches, delays, earnings, scandals) move the
share prices of publishers beyond what the market explains: daily price
panels from vendor feeds, market-model abnormal returns, cumulative abnormal
returns around each event, impact labels and feature tables.
"""

__version__ = "0.1.0"
