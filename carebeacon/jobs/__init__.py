"""Batch jobs. Each applies operators to its inputs and publishes a new version of a folder."""
