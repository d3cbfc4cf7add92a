"""Data quality checks on the raw tables: rejected rows, join fan-out and anomalies."""
