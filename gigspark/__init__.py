"""gigspark: Spark-native analytics for gig-work earnings data.

Every operator takes and returns DataFrames and answers for all workers, zones, platforms or
records in one job. Sub-packages:

- ``sources``: table schemas, typed loading, request-log and CSV parsing, writers.
- ``functions``: shared column expressions (rounding, look-back windows, paging, text similarity).
- ``operators``: the domain computations (market statistics, anomalies, certificates, evidence,
  complaints, clustering, users and jobs, data quality).
- ``plans``: runnable jobs over a folder of tables, composing operators and writing results.
- ``streaming``: Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
