"""Tables maintained incrementally with Structured Streaming.

No job uses a watermark: check-ins arrive days late and with clock skew, and all must be counted. Results are
independent of row order and batch boundaries, and restarting from the same folder neither loses nor duplicates data.

Each ``live_*`` function takes a stream from any source and returns a ``LiveTable``. Each ``stream_*`` function runs
one over the currently available files of an input table and returns the stored result.
"""
