"""Structured Streaming helpers."""

from rivulet.streaming.runner import (EPOCH_COLUMN, epoch_folder_writer, run_until_caught_up,
                                      stream_to_view)

__all__ = ["EPOCH_COLUMN", "epoch_folder_writer", "run_until_caught_up", "stream_to_view"]
