"""Engagement analytics over tables of social-media posts, on Spark.

Cleans and enriches posts, mines frequent hashtag, account and posting-time
patterns, scores posts, accounts and content with a distributed isolation
forest, applies fraud rules and builds the tables behind dashboards and
reports. Every operator is a function from DataFrames to DataFrames.
"""

from postpulse.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
