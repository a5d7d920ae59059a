"""Incremental, checkpointed file ingest with schema evolution and rescue, and streaming queries."""
