"""panelrank: rank and compare entities over periods with Spark DataFrames.

The library aligns differently shaped extracts of an entity-by-period survey
(one latest snapshot without a period column, one history with a period column,
and a feed of later corrections) into one panel, labels entities by ordered
rules, and answers leaderboard and period-comparison questions on it.

Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and picks
the physical strategy.  No data passes through the driver; only small bounded
values (quantile borders that size a ranking, the last applied batch id of a
stored table) are fetched.
"""

__version__ = "0.1.0"
