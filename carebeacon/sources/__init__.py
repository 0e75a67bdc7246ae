"""Readers and writers for versioned table folders, result files, rosters and databases."""
