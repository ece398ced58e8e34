"""Column expressions built only from Spark's own functions."""

from trialscope.functions.codes import band, decode, flag_in
from trialscope.functions.dates import (
    date_shape,
    date_spine,
    days_between,
    null_outside,
    parse_partial_date,
    strict_date,
)
from trialscope.functions.rates import outcome_aggs, pct, rate_columns
from trialscope.functions.text import (
    SPACE_CHARS,
    blank_to_null,
    excludes_text,
    fingerprint,
    json_string,
    json_string_array,
    non_empty,
    one_line,
    split_literal,
    trim_spaces,
)

__all__ = [
    "SPACE_CHARS",
    "band",
    "blank_to_null",
    "date_shape",
    "date_spine",
    "days_between",
    "decode",
    "excludes_text",
    "fingerprint",
    "flag_in",
    "json_string",
    "json_string_array",
    "non_empty",
    "null_outside",
    "one_line",
    "outcome_aggs",
    "parse_partial_date",
    "pct",
    "rate_columns",
    "split_literal",
    "strict_date",
    "trim_spaces",
]
