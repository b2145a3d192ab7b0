"""Structured Streaming jobs that keep the rating tables current as data arrives."""
