"""driftwood: incremental file ingestion and the analytics that follow it, on Apache Spark.

Subpackages:

- ``sources``   file and table sources and sinks (listing, format detection, CSV/JSON, tables);
- ``functions`` column expressions (strict JSON, feed decoding, name cleaning, lineage, hashing);
- ``operators`` relational building blocks, skew-safe ranking and sketches;
- ``plans``     the batch queries over measures, change events, feed lines and fetched documents;
- ``streaming`` the incremental ingest (checkpointed, schema-evolving) and streaming queries.
"""

__version__ = "0.1.0"
