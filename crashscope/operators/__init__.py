"""DataFrame transforms that the named queries compose."""

from crashscope.operators.components import connected_components
from crashscope.operators.counting import (
    COUNT,
    count_by,
    fill_grid,
    keep_top_keys,
    number_within,
    rank_by_count,
    top_counts,
)
from crashscope.operators.lineage import kept, materialize
from crashscope.operators.live_counts import apply_delivery, live_counts
from crashscope.operators.ordering import numbered, running
from crashscope.operators.profiling import column_profile, extent, table_shape
from crashscope.operators.sampling import first_rows, sample_fraction, sample_per_group

__all__ = [
    "COUNT", "apply_delivery", "live_counts", "numbered", "running", "column_profile", "connected_components", "count_by", "extent", "fill_grid", "first_rows",
    "keep_top_keys", "kept", "materialize",
    "number_within", "rank_by_count", "sample_fraction", "sample_per_group", "table_shape",
    "top_counts",
]
