"""Column expressions shared by the jobs: lenient casts, ratios, formatting.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal or scientific number, optionally signed (no NaN / inf).
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def lenient_double(c: Column | str, trim: bool = True) -> Column:
    """Text read as a finite decimal / scientific number, else null."""
    text = _col(c).cast("string")
    if trim:
        text = F.trim(text)
    value = text.try_cast("double")
    # Text of this pattern is never NaN, but can be too large for a double.
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def lenient_long(c: Column | str, trim: bool = True) -> Column:
    """Text read as a number and truncated toward zero to a long, else null."""
    value = lenient_double(c, trim)
    return F.when(F.abs(value) < F.lit(9.2e18), value.cast("long"))


def lenient_int_exact(c: Column | str) -> Column:
    """A value that reads as a whole number in the int range, else null."""
    return exact_int(lenient_double(c))


def exact_int(value: Column) -> Column:
    """A double that is a whole number in the int range, else null."""
    return F.when(
        (value == F.floor(value)) & (F.abs(value) <= F.lit(2147483647.0)), value.cast("int")
    )


def safe_ratio(numerator: Column | str, limit: float) -> Column:
    """``x / limit``, or 0 when the limit is not positive (which disables that rule part)."""
    if limit is None or limit <= 0:
        return F.lit(0.0)
    return _col(numerator).cast("double") / F.lit(float(limit))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
        F.lit(0.0),
    )


def format_fixed4(c: Column | str) -> Column:
    """A number with exactly four decimals, e.g. ``0.6092``."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.0000"))


def format_metric(c: Column | str) -> Column:
    """Four decimals, or ``N/A`` for null / NaN."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit("N/A")).otherwise(format_fixed4(c))


def mean_pm_std(mean: Column | str, std: Column | str) -> Column:
    """``mean +/- std`` with four decimals each; ``N/A`` when the mean is null."""
    mean, std = _col(mean), _col(std)
    return F.when(mean.isNull(), F.lit("N/A")).otherwise(
        F.concat(format_fixed4(mean), F.lit(" +/- "), format_fixed4(F.coalesce(std, F.lit(0.0))))
    )


def mean_from_text(c: Column | str) -> Column:
    """The mean of a ``mean +/- std`` text: the number before the first space."""
    return lenient_double(F.substring_index(_col(c), " ", 1))


def percent_delta(before: Column | str, after: Column | str) -> Column:
    """Signed whole percent change ``100 * (after - before) / |before|``; ``N/A`` if before is 0.

    Halves round to even; the sign follows the unrounded change, so a small
    drop prints ``-0%``.
    """
    before, after = _col(before).cast("double"), _col(after).cast("double")
    change = F.lit(100.0) * (after - before) / F.abs(before)
    sign = F.when(change < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(before == 0, F.lit("N/A")).otherwise(
        F.concat(sign, F.bround(F.abs(change), 0).cast("long").cast("string"), F.lit("%"))
    )


def count_delta(before: Column | str, after: Column | str) -> Column:
    """Percent reduction of a count, written as a change: ``-v%`` for a drop of v (no change is ``-0%``)."""
    before, after = _col(before).cast("double"), _col(after).cast("double")
    drop = F.lit(100.0) * (before - after) / F.abs(before)
    magnitude = F.bround(F.abs(drop), 0).cast("long").cast("string")
    return F.when(before == 0, F.lit("N/A")).otherwise(
        F.when(drop >= 0, F.concat(F.lit("-"), magnitude, F.lit("%"))).otherwise(
            F.concat(F.lit("+"), magnitude, F.lit("%"))
        )
    )


# Display labels of the known detectors, in report order.
MODEL_LABELS = {
    "isolation_forest": "Isolation Forest",
    "lof": "LOF",
    "ocsvm": "One-Class SVM",
    "rule_based_baseline": "Rule-Based Baseline",
    "isolation_forest_tuned": "Isolation Forest Tuned",
    "ensemble_majority_vote": "Ensemble Majority Vote",
}
MODEL_ORDER = (
    "isolation_forest",
    "lof",
    "ocsvm",
    "rule_based_baseline",
    "isolation_forest_tuned",
    "ensemble_majority_vote",
)


def display_model_name(c: Column | str) -> Column:
    """Readable detector label; unknown names get ``_`` replaced by spaces."""
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for kv in MODEL_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), F.regexp_replace(c, "_", " "))


def display_scenario(c: Column | str) -> Column:
    """Scenario name with ``-`` and ``_`` shown as spaces."""
    return F.regexp_replace(_col(c), "[-_]", " ")


def model_sort_key(c: Column | str) -> Column:
    """Fixed report order of the known detectors; unknown names sort last."""
    position = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), _col(c))
    return F.when(position > 0, position).otherwise(F.lit(len(MODEL_ORDER) + 1))
