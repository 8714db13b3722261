"""airstar: an air-quality warehouse built on Spark DataFrames.

Landed API readings are cleaned to one row per city and UTC hour, shaped into a star schema
(city and time dimensions around a pollutant fact table), checked against the declared
database types and keys, and published to files, catalog tables or a JDBC database, in batch
or incrementally with Structured Streaming.

Layout:

- ``functions``: column expressions (time parsing, text stripping, payload decoding, rounding).
- ``sources``: table readers and writers (raw, clean, star, manifest, CSV, JDBC).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, star building, checks, ingest,
  analytics).
- ``plans``: whole jobs over a folder of tables, each taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of landing and cleaning.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
