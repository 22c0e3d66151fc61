"""Readers for the review tables, the JSON landing feed and document sinks."""
