"""Form types that get special handling in the lake's jobs."""

ANNUAL_REPORT = "10-K"
AMENDED_ANNUAL_REPORT = "10-K/A"
QUARTERLY_REPORT = "10-Q"
CURRENT_REPORT = "8-K"
OWNERSHIP_CHANGE = "4"
