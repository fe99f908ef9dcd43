"""Silver-layer business entities: merged, cleansed and joined to their parent records."""
