"""Incremental updates and read optimization for existing warehouse tables."""
