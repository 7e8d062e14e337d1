"""Data quality checks that emulate database constraints. Each returns the violating rows."""
