"""Structured Streaming jobs over message topics.

Every job is a transform from a streaming topic DataFrame plus a sink. Sinks commit per
micro-batch and are idempotent per batch id, so a query restarted from its checkpoint
after a stop or a lost executor neither loses nor repeats rows.
"""
