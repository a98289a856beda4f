"""Exchange rate ingestion, lake loads, data quality checks and analytics."""
