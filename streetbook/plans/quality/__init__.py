"""Data quality checks to run on a release before it is published."""
