"""marketbars: daily market-bar analytics on Apache Spark.

The library turns bars landed by a quote-vendor fetch job into a cleaned
current-bar table and a daily metrics table (returns, ranges, gaps, rolling
averages, volatility, volume ratios, cross-sectional averages and cumulative
returns), loads it to Parquet or JDBC targets, verifies the load, and reports
on the quality of the landed data.  Every step is a DataFrame operator built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
