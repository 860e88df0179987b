"""Structured Streaming jobs that can be stopped and resumed without data loss or duplicates."""
