"""tierflow: layered ETL on Spark.

Messy delimited files and message streams become clean, checked tables across
raw, trusted and delivery layers. Every job is a function that takes and
returns DataFrames (or writes a layer), so Catalyst plans each pipeline as one
query and the same transforms serve batch and Structured Streaming.

Subpackages:

* ``functions``  -- column expressions (cleaning, keys, number parsing, calendar).
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, windows, checks).
* ``sources``    -- readers and writers for files, layers, catalog tables and JDBC.
* ``plans``      -- the end-to-end jobs over the bank, complaint, employer and
  transaction tables.
* ``streaming``  -- message publishing, stream parsing, lookup enrichment,
  dead letters and file-arrival ingestion.
"""

__version__ = "0.1.0"
