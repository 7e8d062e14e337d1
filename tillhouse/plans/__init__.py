"""End-to-end pipelines that chain several jobs behind one entry point."""
