"""Gold layer: history tables, fact tables and data marts for analytics."""
