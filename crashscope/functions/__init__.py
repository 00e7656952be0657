"""Column expressions used by the queries. All are native Spark expressions (no Python UDFs)."""

from crashscope.functions.binning import (
    TEMP_BANDS,
    equal_width_bin,
    equal_width_label,
    temp_band,
    temp_band_order,
    temp_range,
    temp_range_five_degree,
)
from crashscope.functions.dates import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    clock_hour,
    month_name,
    month_name_of,
    parse_12h_timestamp,
    parse_mdy_date,
    parse_wall_clock,
    weekday_name,
    year_text,
    year_text_between,
)
from crashscope.functions.predicates import mentions_word, snowy, snowy_or_blizzard
from crashscope.functions.routes import (
    interstate_token,
    mentioned_routes,
    names_route,
    on_interstate,
    first_route,
)

__all__ = [
    "MONTH_NAMES", "TEMP_BANDS", "clock_hour", "equal_width_bin", "equal_width_label",
    "first_route", "interstate_token", "mentioned_routes", "mentions_word", "month_name",
    "month_name_of", "names_route", "on_interstate", "parse_12h_timestamp", "parse_mdy_date",
    "parse_wall_clock", "snowy", "snowy_or_blizzard", "temp_band", "temp_band_order", "temp_range",
    "temp_range_five_degree", "WEEKDAY_NAMES", "weekday_name", "year_text", "year_text_between",
]
