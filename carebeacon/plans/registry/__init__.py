"""Reading and maintaining the stored registry."""
