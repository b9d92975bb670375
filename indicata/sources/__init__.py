"""Readers and writers: raw tables, delivered CSV text, the partitioned lake, the catalog."""
