"""Writers for merged Parquet tables, run logs, CSV extracts and SQL databases."""
