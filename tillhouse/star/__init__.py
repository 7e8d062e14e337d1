"""The star schema: five dimension tables, one fact table and the sales view used by reports."""
