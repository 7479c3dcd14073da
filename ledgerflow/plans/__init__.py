"""Composed jobs: cleaning, district reports, account activity, data quality and the batch run."""
