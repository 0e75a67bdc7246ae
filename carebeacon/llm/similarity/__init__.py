"""Near-duplicate and benchmark contamination detection."""
