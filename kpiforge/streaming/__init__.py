"""Structured Streaming jobs over the order line and click streams.

Every job writes through ``foreachBatch`` into a keyed table with idempotent merges,
and keeps its progress in a checkpoint folder; a restart resumes from the last
committed batch, and a replayed batch rewrites the same rows, so nothing is lost or
counted twice. No watermark drops late rows.
"""

from kpiforge.streaming.runner import run_until_caught_up

__all__ = ["run_until_caught_up"]
