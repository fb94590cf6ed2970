"""Batch jobs that validate their inputs, run the plans and publish results under a run date."""
