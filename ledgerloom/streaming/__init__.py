"""Streaming jobs that incrementally update stored tables as rows and files arrive.

Accounting corrections must never be dropped, however late they arrive, so these jobs use no watermarks. The resulting
state is unbounded, so it is kept in the target table rather than in executor memory, and each micro-batch is merged
into that table.
"""
