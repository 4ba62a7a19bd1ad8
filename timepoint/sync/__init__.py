"""Incremental, resumable sync of partitions into an archive. A failed partition does not abort the sync."""
