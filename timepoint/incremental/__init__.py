"""Incremental maintenance of persisted tables and the archive, without full rebuilds."""
