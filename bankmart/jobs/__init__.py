"""Batch jobs: read the warehouse, run a plan, write the result and log the run."""
