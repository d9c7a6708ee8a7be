"""Readers and writers for collector files, partitioned tables, snapshots and text exports."""
