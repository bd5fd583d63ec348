"""Structured Streaming jobs that incrementally update stored tables as files arrive.

The jobs use no watermarks because they accept arbitrarily late data. Permanent state is stored in tables that are
committed atomically with the results, which avoids unbounded state growth on the executors.
"""
