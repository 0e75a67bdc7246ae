"""Personal data (PII) detection and masking using only built-in DataFrame functions."""
