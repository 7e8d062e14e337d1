"""Structured Streaming jobs. Each loads all available inbox files into tables, stops, and can be restarted.

Watermarks cannot be used: arbitrarily late data and old files are accepted, and keys never expire. State that
grows with the feed is therefore kept in tables rather than in the executors' state stores, and each batch reads
only the id ranges or periods it needs. Redeliveries can occur at any time, as can rows that fill a gap in the
arrival numbers. If such a row would invalidate an already persisted first arrival or running total, it is
quarantined as 'out_of_order' instead.
"""
