"""Column expressions shared by the reports.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from billscope.functions.keys import OBJECT_ID_PATTERN, is_object_id, object_id_key
from billscope.functions.text import plus_simple
from billscope.functions.dates import utc_date, utc_month, utc_wall_clock
from billscope.functions.fiscal import (
    FISCAL_MONTH_NAMES, FISCAL_YEAR_RANGES, fiscal_month_label, fiscal_position,
    fiscal_year_label, fiscal_year_of, month_name_to_number,
)
from billscope.functions.rules import (
    STATUS_LABELS, map_status_code, payment_method, percent_change,
    round_half_even_2,
)
from billscope.functions.output import coerce_number, as_sheet_text

__all__ = [
    "OBJECT_ID_PATTERN", "is_object_id", "object_id_key", "plus_simple",
    "utc_date", "utc_month", "utc_wall_clock", "FISCAL_MONTH_NAMES",
    "FISCAL_YEAR_RANGES", "fiscal_month_label", "fiscal_position",
    "fiscal_year_label", "fiscal_year_of", "month_name_to_number",
    "STATUS_LABELS", "map_status_code", "payment_method", "percent_change",
    "round_half_even_2", "coerce_number", "as_sheet_text",
]
