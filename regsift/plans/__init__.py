"""Restartable end-to-end ETL jobs."""
