"""Predefined queries over a snapshot. Each takes a SparkSession and the snapshot folder.

Snapshots are read-only: queries that run a load first copy the stores to the shared folder.
``sql/`` contains DuckDB reference implementations used to validate many of the results.
"""

from datetime import date

# Default as-of date for portfolio valuation.
VALUATION_DAY = date(2024, 12, 31)
# Date of the previous report, when the snapshot's stores were captured.
LAST_REPORT_DAY = date(2024, 12, 27)
