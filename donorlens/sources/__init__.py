"""Schema definitions, readers and crash-safe table storage."""
