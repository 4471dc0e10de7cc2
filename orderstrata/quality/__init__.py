"""Data quality checks that can fail a run, and reports for diagnosing data issues."""
