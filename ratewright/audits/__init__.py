"""Source data quality checks, and reconciliations of records that the exhibits drop or duplicate."""
