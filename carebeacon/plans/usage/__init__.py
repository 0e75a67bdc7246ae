"""Daily usage counters and the reports derived from them."""
