"""tidewater: load raw taxi-trip files into analytical tables with Spark, and query them.

The package is a set of schema-generic DataFrame functions:

* ``sources``   - read landed CSV text (with file provenance and line numbers), catalog
                  tables and JDBC tables.
* ``functions`` - column-level rules: null markers, type inference, timestamp parsing,
                  ``Borough/Zone`` labels.
* ``operators`` - row ordinals, size-checked lookups, profiles, limits and data-quality
                  reports.
* ``sinks``     - create, replace and append catalog tables; JDBC writes.
* ``plans``     - end-to-end jobs: trip labelling, CSV ingest, lake landing, retention and
                  the warehouse load.
* ``streaming`` - the same jobs run incrementally with Structured Streaming.

Every function builds a lazy Spark plan; nothing is collected on the driver except
bounded metadata (a header line, a per-split row count table, one row of type flags).
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "workspace"]
