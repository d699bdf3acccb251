"""Streaming versions of the batch jobs, built from the same operators.

No stream uses a watermark, because call outcomes, stock counts and order lines must be processed however late
they arrive. State is stored in tables, and micro-batch processing is idempotent.
"""
