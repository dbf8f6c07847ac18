"""Batch jobs that apply operators to stored tables. Each takes its locations as arguments and is safe to rerun."""
