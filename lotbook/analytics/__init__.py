"""Reports, data quality checks and models built on accounting data and price history."""
