"""Readers and writers for tables, CSV directories, submissions, saved models and incrementally loaded tables."""
