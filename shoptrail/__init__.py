"""Clickstream analytics for an e-commerce site, written as Spark jobs.

The library turns a log of user actions (searches, clicks, orders, payments)
and an ad-click topic into reports: user cohorts, top categories and their
most active sessions, page-to-page conversion, regional product rankings, and
a self-maintaining blacklist of abusive ad clickers.

Layout:

* ``functions``  -- column expressions shared by every job (id lists, action
  types, percent text, epoch days, composite keys).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks and reports.
* ``sources``    -- reading and writing: Parquet folders, the catalog, JDBC,
  the ad-click topic, and the published state tables.
* ``streaming``  -- Structured Streaming jobs over the ad-click topic.
* ``plans``      -- runnable jobs that bind tables, parameters and sinks.
"""

__version__ = "0.1.0"
