"""The extract and data quality checks on its linked source records."""
