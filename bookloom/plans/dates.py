"""Default dates for the jobs. Cutoffs are exclusive: only sessions before a cutoff count as history."""

from datetime import date

# As-of date for scoring customers and serving recommendations.
TODAY = date(2026, 1, 1)

# Train/test split date: recommenders train on earlier sessions and are evaluated on the rest.
TRAIN_END = date(2025, 1, 1)

# The latest month start whose renewal horizon has fully elapsed by TODAY.
RENEWAL_CUTOFF = date(2025, 7, 1)

# Date of the first monthly snapshot, which has one year of history available.
FIRST_SNAPSHOT = date(2023, 1, 1)

# Cutoff for incremental updates, which refit user parameters between full training runs.
UPDATE_END = date(2025, 7, 1)

# Run dates for replaying archived uploads. Each run loads files received before its date; a final run loads all.
ARCHIVE_RUNS = (date(2026, 2, 1), date(2026, 3, 1))

# Start and end dates of the sales report, both inclusive.
REPORT_PERIOD = (date(2025, 3, 15), date(2025, 9, 14))
