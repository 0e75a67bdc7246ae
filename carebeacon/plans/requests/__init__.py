"""Captured HTTP requests: access rules, bodies and responses."""
