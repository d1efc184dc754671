"""Streaming jobs that keep stored tables up to date as feed records and files arrive.

Prices can arrive months late and must still be included, so no job sets a watermark or drops late
data. Each job stores its checkpoint and tables under one root path, and resumes from that
checkpoint when restarted with the same root.
"""
