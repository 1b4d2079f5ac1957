"""Column expressions used by the rail tables; all run inside the JVM."""

from signalbox.functions import scalars
from signalbox.functions.scalars import (
    composite_key, decode_codes, epoch_ms_to_timestamp, fill_default, geo_point, is_json_object_text,
    json_elements, json_exists, json_query, json_value, late_indicator, nested_row, pad_code,
    parse_date, payload_text, platform_label, route_endpoints, swap_schedule_type, utc_day, utc_hour,
    variation_label, whole_number,
)

__all__ = list(scalars.__all__)
