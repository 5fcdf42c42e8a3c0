"""Data quality checks for the models and profiling of the input data."""
