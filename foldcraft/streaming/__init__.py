"""Structured Streaming jobs that update their results incrementally."""

from foldcraft.streaming.jobs import (
    stream_account_scoring,
    stream_blend_upsert,
    stream_daily_metrics,
    stream_win_ratios,
)

__all__ = [
    "stream_account_scoring",
    "stream_blend_upsert",
    "stream_daily_metrics",
    "stream_win_ratios",
]
