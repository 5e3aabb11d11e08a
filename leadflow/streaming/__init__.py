"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Each job processes the available input and returns its table. Rerunning with the same ``out_dir``
resumes from the checkpoint. No job sets a watermark, because late data must never be dropped.
"""
