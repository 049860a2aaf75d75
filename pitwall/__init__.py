"""pitwall: lap-timing analytics on Apache Spark.

The library turns stored lap-timing archives into per-driver pace features.
Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is spread over the cluster by race:

* ``pitwall.sources``    typed readers for the archive tables and the JSON pages
* ``pitwall.functions``  column expressions (duration parsing, robust statistics)
* ``pitwall.operators``  DataFrame -> DataFrame steps (gaps, validity, stints, outliers)
* ``pitwall.plans``      end-to-end jobs and reports built from the operators
* ``pitwall.streaming``  Structured Streaming versions of the incremental jobs
"""

RACE = ("series", "year", "round")

# Labels of the two timing feeds in the ``dataset`` column of every result table:
# the rich lap-record feed and the text timing feed.
RICH_FEED = "fastf1"
TEXT_FEED = "ergast"

__all__ = ["RACE", "RICH_FEED", "TEXT_FEED"]
