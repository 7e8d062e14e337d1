"""Demand and customer models.

All work that scales with the data runs in Spark; only coefficients and centroids are collected to the driver.
They are rounded before use so that results do not depend on task completion order.
"""
