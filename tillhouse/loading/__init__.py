"""Load source files and raw transactions into the master tables and the wide, enriched sales table."""
