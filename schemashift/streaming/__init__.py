"""Structured Streaming jobs: change feeds applied continuously.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to a folder named by its batch id (overwritten on a retry), so a
stop and restart neither loses nor double-applies a change."""
