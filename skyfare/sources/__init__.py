"""Reading and writing: the given Parquet tables, CSV extracts and catalog objects."""
