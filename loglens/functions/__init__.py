"""Scalar column expressions used inside the jobs."""

from loglens.functions.scalars import (
    count_delta,
    display_model_name,
    display_scenario,
    format_fixed4,
    format_metric,
    is_finite,
    lenient_double,
    lenient_int_exact,
    lenient_long,
    mean_from_text,
    mean_pm_std,
    model_sort_key,
    percent_delta,
    ratio_or_zero,
    safe_ratio,
)

__all__ = [
    "count_delta",
    "display_model_name",
    "display_scenario",
    "format_fixed4",
    "format_metric",
    "is_finite",
    "lenient_double",
    "lenient_int_exact",
    "lenient_long",
    "mean_from_text",
    "mean_pm_std",
    "model_sort_key",
    "percent_delta",
    "ratio_or_zero",
    "safe_ratio",
]
