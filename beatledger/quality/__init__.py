"""Data quality checks for the reports, and fixes for the issues they detect."""
