"""Shared utilities for corpus operators: Arrow batches, word hashes, keyed joins and task files."""
