"""Bronze layer: raw table replication, recovery and replication metadata."""
