"""Storage layer for published Parquet tables and scratch tables on shared storage."""
