"""Auditing roster spreadsheets against the registry."""
