"""Column expressions used by the operators and jobs; all run inside the JVM except ``text``'s summarizer."""

from cairn.functions.dates import decade, parse_ymd_date, trim_space, utc_day, utc_month
from cairn.functions.json import json_string
from cairn.functions.lists import fill_empty_array, parse_id_list
from cairn.functions.names import snake_case
from cairn.functions.text import extractive_summary, random_key, summarize_text

__all__ = [
    "decade", "parse_ymd_date", "trim_space", "utc_day", "utc_month", "json_string",
    "fill_empty_array", "parse_id_list", "snake_case", "extractive_summary", "random_key",
    "summarize_text",
]
