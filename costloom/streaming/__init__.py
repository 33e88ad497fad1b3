"""Structured Streaming jobs that consume the rate change feed.

Each job processes all available files and then returns its table. Checkpoints are stored in the output
directory, so the next run reads only new files and an interruption never loses or duplicates a row.
Duplicates and late rows can arrive with unbounded delay, so no job uses a watermark.
"""
