"""tellerflow: a Spark-native retail-bank warehouse.

Seven bank feeds (branches, channels, calendar, customers, accounts,
transactions, fraud labels) are staged into keyed tables, conformed into a
star schema of five dimensions around a fraud-enriched transaction fact, and
reported on.  Every step is a DataFrame transformation, so Catalyst plans it
and the cluster runs it; nothing passes whole through the driver.

Layout:

- ``schemas``      table shapes, keys, relations and text length limits
- ``functions``    column expressions (flags, dates, segments, codes)
- ``operators``    keyed staging and upserts, data-quality gates, sketches,
                   graph components, time-window bursts
- ``sources``      feed readers, CSV and JDBC I/O, run folders
- ``plans``        warehouse builds, reports, analytics, audits, jobs
- ``streaming``    Structured Streaming versions of the feed jobs
"""

__all__ = ["schemas"]
