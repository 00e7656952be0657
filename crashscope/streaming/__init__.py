"""Structured Streaming jobs over crash files that arrive in a landing folder."""

from crashscope.streaming.running_counts import (
    read_counts,
    start_year_state_counts,
    year_state_counts_stream,
)

__all__ = ["read_counts", "start_year_state_counts", "year_state_counts_stream"]
