"""Answering lookups and analyzing lookup history."""
