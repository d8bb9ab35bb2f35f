"""Structured Streaming jobs.

Each `start_*` function takes a stream, an output and a checkpoint folder, and returns the running
query. With a trigger `interval` such as '30 seconds' it keeps polling its source; without one it
processes the available data and stops. Restarting with the same folders resumes from the checkpoint.
"""
