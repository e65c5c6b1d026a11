"""Batch jobs. Each takes its inputs and an output location, and overwrites that location on completion."""
