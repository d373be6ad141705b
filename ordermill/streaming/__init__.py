"""Streaming queries that incrementally update tables as files, lines and facts arrive.

Each stream stores its checkpoint and tables under one folder, and resumes from that checkpoint when
restarted on the same folder. No stream uses a watermark, because late data must never be dropped.
"""
