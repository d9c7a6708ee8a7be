"""Batch jobs that read input, apply operators and publish the result.

Every job is safe to rerun or to restart after an interruption, and raises on failure.
"""
