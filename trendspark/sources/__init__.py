"""Readers and writers. Paths can be any URI supported by Spark's file systems."""
