"""Main text extraction and archive handling for web pages."""
