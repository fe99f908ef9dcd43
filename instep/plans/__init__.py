"""Jobs that span several tables, sources or layers."""
