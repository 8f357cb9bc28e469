"""Structured Streaming jobs over landed bills and CRM responses.

Each job reads its landing folder as a file stream with an explicit schema,
keeps its progress in a checkpoint folder and applies every micro-batch to
its result tables exactly once (see :mod:`billscope.sinks.batches`), so a
stopped job restarted on the same checkpoint ends with the same tables.
"""
