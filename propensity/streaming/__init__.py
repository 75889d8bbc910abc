"""The campaign's Structured Streaming jobs.

Each run processes, in micro-batches, the files that have arrived since the last run with the same
``output_dir``, and returns the updated table. Schedule runs as often as fresh results are needed.
No job sets a watermark, so late records are never dropped, and results are independent of
arrival order, batch boundaries and restarts.
"""
