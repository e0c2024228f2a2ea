"""Reading and writing tables: schemas, source systems, Parquet folders and scratch space."""
