"""General-purpose DataFrame operators that handle skew by distributing hot keys and large groups across tasks."""
