"""parley: Spark-native analytics over chat and channel message archives.

The package is organised by role:

* ``parley.functions``  – column expressions (UTC calendar fields, shares, names, file extensions).
* ``parley.sources``    – typed readers and writers: archive tables, landed payloads, media
  folder listings, CSV export, JDBC, object-store copies.
* ``parley.operators``  – DataFrame-to-DataFrame operators: activity shares, report tables,
  conversations, pseudonyms, media bookkeeping, incremental ingest, validation, sketches.
* ``parley.plans``      – runnable jobs that read an archive root and chain operators,
  including the end-to-end ingest, refresh and report pipelines.
* ``parley.streaming``  – Structured Streaming jobs (catch-up ingest, running day counts).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
