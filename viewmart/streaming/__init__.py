"""Structured Streaming jobs that consume the topic: the loader, relay, taps and streaming tables.

Each `start_*` function takes a message stream and a `Schedule`, and returns the running query.
"""
