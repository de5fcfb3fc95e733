"""Column expressions shared by the operators."""

from gridcast.functions.columns import (
    bin_index, clean_value, epoch_ms_to_wall_time, floor_time, hash_fraction, weekday_monday0,
)

__all__ = ["bin_index", "clean_value", "epoch_ms_to_wall_time", "floor_time", "hash_fraction",
           "weekday_monday0"]
