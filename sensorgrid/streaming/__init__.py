"""Structured Streaming versions of the batch jobs.

Each stream reads a table's files as they arrive and stores its checkpoint and tables under one
``output`` folder. Restarting with the same folder resumes from the checkpoint.

Data can arrive days late and must still be processed, so only ``stream_finalized_slots`` uses a watermark,
tracked per sensor. State that grows over time is stored in keyed tables rather than in the state store, so
a micro-batch reads and rewrites only the files for the affected days and sensors.
"""
