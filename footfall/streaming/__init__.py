"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Their results do not depend on batch boundaries, arrival order or restarts.
"""
