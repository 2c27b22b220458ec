"""Generic DataFrame operators; each takes column names as arguments."""

from farebox.operators.conform import all_rules_pass, conform, first_failed_rule, pad_missing_columns, some_rule_fails
from farebox.operators.dedup import discarded_by_key, expand_counts, keep_first_by_key
from farebox.operators.regression import linear_fit_by_group
from farebox.operators.scd import current_versions, refresh_history_for_keys, scd_type1, scd_type2, versions_as_of
from farebox.operators.sketches import distinct_estimate, frequent_items, quantiles_by_group
from farebox.operators.star import checked_broadcast, code_dimension, date_dimension, lookup_join

__all__ = [
    "all_rules_pass",
    "checked_broadcast",
    "code_dimension",
    "conform",
    "current_versions",
    "date_dimension",
    "discarded_by_key",
    "distinct_estimate",
    "expand_counts",
    "first_failed_rule",
    "frequent_items",
    "keep_first_by_key",
    "linear_fit_by_group",
    "lookup_join",
    "pad_missing_columns",
    "quantiles_by_group",
    "refresh_history_for_keys",
    "scd_type1",
    "scd_type2",
    "some_rule_fails",
    "versions_as_of",
]
