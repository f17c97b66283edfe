"""carepulse: Spark-native analytics for multi-site hospital data.

Reports take DataFrames and return lazy DataFrames built from native Spark
expressions; nothing is collected to the driver while building them.

Subpackages:

* ``sources``   -- reading tables, CSV ingestion, upload validation, registry
* ``functions`` -- column expressions: exact rounding, labels, measures
* ``operators`` -- reusable distributed building blocks (current versions,
                   shares, ranks, count expansion, per-entity calendars)
* ``plans``     -- the reports, revenue panels, chart datasets, data quality,
                   trend analytics, export and the end-to-end refresh
* ``streaming`` -- Structured Streaming jobs over the admissions and bills feeds
"""

__version__ = "0.1.0"
