"""Column helpers shared by the operators."""

from cabflow.functions.columns import (
    clip, euclidean, map_labels, nan_to_null, nearest_index, safe_ratio,
    time_parts, to_double, to_timestamp_ntz, to_whole_int, trip_duration,
)
