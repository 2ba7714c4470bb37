"""Default values for job parameters."""

from datetime import date

# Time zone of all local timestamps in the status feed and the ride files.
TIME_ZONE = "America/Los_Angeles"

# Date range of the weather history to fetch (inclusive).
HISTORY_START = date(2013, 8, 29)
HISTORY_END = date(2015, 8, 31)

# Weather API request limit per import.
REQUEST_BUDGET = 1000

# Number of time slots shown on the dashboard.
BOARD_SLOTS = 12

# Random seed for sampling a balanced training set.
SAMPLE_SEED = 42
