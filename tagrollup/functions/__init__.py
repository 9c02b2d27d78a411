"""Column expressions: text splitting, strict number checks, time and summaries."""

from . import numbers, summary, text, time

__all__ = ["numbers", "summary", "text", "time"]
