"""Structured Streaming jobs.

Each call processes the data that has arrived since the previous run and then returns, so any scheduler
can run it. Checkpoints and state are kept in the job's store directory. Watermarks are not used because
rows can arrive years late and must never be dropped.
"""
