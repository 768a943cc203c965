"""Structured Streaming jobs that incrementally update the stored tables.

Each job takes streaming DataFrames and a checkpoint directory, and returns the started query. With
``trigger_interval=None`` it processes all available data and stops; with an interval such as
``"30 minutes"`` it keeps running. A job restarted on the same checkpoint resumes where it left off.
"""
