"""Incremental loading and running counts over the snapshot stream."""
