"""Retail repurchase analytics on Spark.

From receipt lines in a retail star schema the library builds member daily
sales, first-purchase cohorts, basket and trip figures, right-censored
time-to-repurchase durations, Kaplan-Meier curves with Greenwood bands, a
conditional-inference survival tree, and streaming or incremental versions of
the core tables.  Every operator is a function from DataFrames to DataFrames
built from Spark's own expressions, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
