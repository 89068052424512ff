"""Structured Streaming jobs that update results incrementally as files arrive in an input folder.

Late ticks are never dropped, so results match the batch jobs regardless of arrival order, batch
size or restarts.
"""
