"""Staged product catalogue changes and point-in-time pricing of sales."""
