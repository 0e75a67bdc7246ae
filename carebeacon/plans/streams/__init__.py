"""Replaying historical data through the streaming jobs."""
