"""Batch jobs that load, update and maintain the warehouse. Every job is safe to rerun after an interruption."""
