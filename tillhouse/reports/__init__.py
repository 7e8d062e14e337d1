"""Sales reports. Revenue is net of returns and ignores null amounts; ratios have two decimal places."""

DEFAULT_YEAR = 2019
