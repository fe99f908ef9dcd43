"""Streaming jobs that apply a change feed to target tables and resume from a checkpoint."""
