"""Generic DataFrame operators: nothing here knows about studies."""

from trialscope.operators.aggregates import RATE_NAMES, outcome_rates, top_k, with_share
from trialscope.operators.explode import explode_delimited, explode_json_array, trimmed
from trialscope.operators.graph import connected_components, walk_pointers
from trialscope.operators.joins import build_bridge, lookup, orphans
from trialscope.operators.keys import Keyed, with_dense_key
from trialscope.operators.quality import (
    non_negative,
    not_null,
    relationship_count,
    relationships,
    row_check_counts,
    tie_out,
    unique,
    unique_count,
)

__all__ = [
    "RATE_NAMES",
    "Keyed",
    "build_bridge",
    "connected_components",
    "explode_delimited",
    "explode_json_array",
    "lookup",
    "non_negative",
    "not_null",
    "orphans",
    "outcome_rates",
    "relationship_count",
    "relationships",
    "row_check_counts",
    "tie_out",
    "top_k",
    "trimmed",
    "unique",
    "unique_count",
    "walk_pointers",
    "with_dense_key",
    "with_share",
]
