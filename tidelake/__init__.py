"""tidelake: a Spark library that turns raw daily retail batches into trusted tables.

Layers, all expressed with the DataFrame API so Catalyst plans the work:

* ``sources``   - scans of landed lines, CSV drops, API pages and named Parquet tables
* ``functions`` - column expressions (ISO time parsing, exact cent rounding, URI parts)
* ``operators`` - schema-generic steps: rule routing, deduplication, SCD merges,
                  metrics, BI measures, operations queries and sinks
* ``plans``     - the retail configuration and the table-level jobs built from operators
* ``streaming`` - incremental Structured Streaming variants of the daily jobs
"""

__version__ = "0.1.0"
