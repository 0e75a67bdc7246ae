"""Cleaning result files and merging them into the registry."""
