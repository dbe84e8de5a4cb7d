"""Batch jobs that change the warehouse: the daily load, backfills, repairs and exports."""
