"""Reading inputs and writing outputs: Parquet tables, CSV files and scratch space."""
