"""Checks, monitors and estimates for assessing replication health."""
