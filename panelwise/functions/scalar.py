"""Scalar column functions.

All of them build Catalyst expressions, so they run inside whole-stage code
generation on the executors.  None of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "GERMAN_MONTHS",
    "UNKNOWN_DISTRICT",
    "clean_text",
    "parse_money",
    "parse_flag",
    "unify_level",
    "analysis_level",
    "area_key",
    "composite_key",
    "date_parts",
    "month_label",
    "round_half_up",
    "round_ratio",
    "round_ratio_of",
    "safe_divide",
    "relative_change",
    "ratio_minus_one",
    "years_between",
    "annualize",
    "format_amount",
    "number_parts", "comma_text",
    "decimal_comma",
]

# German month names, January to December, used in report labels.
GERMAN_MONTHS = [
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
]

# Placeholder used in district keys when a listing has no district at all.
UNKNOWN_DISTRICT = "unbekannt"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_money(c: Column | str) -> Column:
    """Parse a money string: keep only digits and '.', then cast to double.

    ``'$1,234.50'`` gives 1234.5 and ``'-5'`` gives 5 (the sign is lost, as in
    the source files' loader); empty or malformed text gives NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.nullif(digits, F.lit("")).try_cast("double")


def parse_flag(c: Column | str) -> Column:
    """``'t'`` (any case) is true, other text false, NULL stays NULL."""
    return F.lower(_col(c)) == F.lit("t")


def unify_level(coarse: Column | str, fine: Column | str) -> Column:
    """The coarse area when present, else the fine one."""
    return F.coalesce(_col(coarse), _col(fine))


def analysis_level(coarse: Column | str, coarse_name: str = "neighbourhood_group",
                   fine_name: str = "neighbourhood") -> Column:
    """Name of the level :func:`unify_level` used; the fine level when both are NULL."""
    return F.when(_col(coarse).isNotNull(), F.lit(coarse_name)).otherwise(F.lit(fine_name))


def area_key(city: Column | str, district: Column | str) -> Column:
    """``city|district``, with ``unbekannt`` for a NULL district; NULL if the city is NULL."""
    return F.concat(_col(city), F.lit("|"), F.coalesce(_col(district), F.lit(UNKNOWN_DISTRICT)))


def composite_key(*parts: Column | str) -> Column:
    """Pipe-joined text of the parts (dates as ISO text); NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def date_parts(d: Column | str, prefix: str = "snapshot_") -> list[Column]:
    """Year, quarter and month as bigint columns named ``<prefix>year`` etc."""
    d = _col(d)
    return [
        F.year(d).cast("bigint").alias(f"{prefix}year"),
        F.quarter(d).cast("bigint").alias(f"{prefix}quarter"),
        F.month(d).cast("bigint").alias(f"{prefix}month"),
    ]


def month_label(d: Column | str, names: list[str] | None = None) -> Column:
    """``'<month name> <year>'``, e.g. ``'März 2026'``."""
    d = _col(d)
    months = F.array(*[F.lit(m) for m in (names or GERMAN_MONTHS)])
    return F.concat(F.element_at(months, F.month(d)), F.lit(" "), F.year(d).cast("string"))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Spark rounds the decimal value of the double (its shortest text), so
    0.07125 gives 0.0713 and 2.675 gives 2.68.
    """
    return F.round(_col(c), digits)


def round_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """Exact ``num / den`` of two integers, rounded half away from zero.

    Computed with integer arithmetic, so no binary fraction can tip a half
    either way.  NULL when ``den`` is NULL or 0.
    """
    num, den = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    scale = 10 ** digits
    q = F.call_function("div", F.abs(num) * (2 * scale) + F.abs(den), F.abs(den) * 2)
    signed = F.when(F.signum(num) * F.signum(den) < 0, -q).otherwise(q)
    return F.when(den != 0, (signed.cast("double") / F.lit(float(scale))))


def round_ratio_of(num: str, den: str, digits: int) -> Column:
    """:func:`round_ratio` of two named columns, built as one SQL expression.

    Same result as ``round_ratio(F.col(num), F.col(den), digits)``; cheaper to
    plan, so aggregates compute the counts first and the ratios afterwards.
    """
    scale = 10 ** digits
    n, d = f"CAST(`{num}` AS DECIMAL(38,0))", f"CAST(`{den}` AS DECIMAL(38,0))"
    q = f"((abs({n}) * {2 * scale} + abs({d})) div (abs({d}) * 2))"
    return F.expr(f"CASE WHEN {d} = 0 THEN NULL WHEN sign({n}) * sign({d}) < 0 "
                  f"THEN CAST(-{q} AS DOUBLE) / {float(scale)} ELSE CAST({q} AS DOUBLE) / {float(scale)} END")


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double; NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), F.nullif(_col(b).cast("double"), F.lit(0.0)))


def relative_change(cur: Column | str, prev: Column | str) -> Column:
    """``(cur - prev) / prev``; NULL when an operand is NULL or ``prev`` is 0."""
    return safe_divide(_col(cur) - _col(prev), prev)


def ratio_minus_one(cur: Column | str, base: Column | str) -> Column:
    """``cur / base - 1``; NULL when an operand is NULL or ``base`` is 0."""
    return safe_divide(cur, base) - F.lit(1.0)


def years_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` divided by 365.25."""
    return F.datediff(_col(end), _col(start)).cast("double") / F.lit(365.25)


def annualize(ratio: Column | str, years: Column | str) -> Column:
    """``ratio ^ (1 / years)``; NULL unless ``years > 0`` and ``ratio`` is not NULL."""
    years = _col(years)
    return F.when(years > 0, F.pow(_col(ratio), F.lit(1.0) / years))


def format_amount(c: Column | str, suffix: str = " €") -> Column:
    """Whole amount with '.' as thousands separator, e.g. ``'1.234 €'``."""
    whole = F.round(_col(c), 0)
    return F.concat(F.translate(F.format_number(whole, 0), ",", "."), F.lit(suffix))


def number_parts(c: Column | str) -> Column:
    """The shortest text of a double, or its sign, digits and exponent where Spark prints an exponent."""
    return F.split(F.regexp_replace(_col(c).cast("string"), r"^(-?)(\d)\.(\d+)E(-?\d+)$", "$1 $2$3 $4"), " ")


def comma_text(parts: Column | str) -> Column:
    """Text with a decimal comma from :func:`number_parts`."""
    sign, digits, exp = (F.get(_col(parts), F.lit(k)) for k in range(3))
    exp = exp.try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exp + 2), F.lit("0"))
    shifted = F.when(exp < 0, F.concat(F.lit("0,"), F.repeat(F.lit("0"), -exp - 1), digits)).otherwise(
        F.concat(F.substring(padded, F.lit(1), exp + 1), F.lit(","), F.substring(padded, exp + 2, F.length(padded))))
    # Zeros at the end go, but for one after the comma.
    long = F.concat(sign, F.regexp_replace(shifted, r"(?<=,\d{1,400})0+$", ""))
    return F.when(F.size(_col(parts)) == 1, F.regexp_replace(sign, r"(?<=\d)\.", ",")).otherwise(long)


def decimal_comma(c: Column | str) -> Column:
    """Plain-notation text of a double with a decimal comma: 26.0 gives ``'26,0'`` and 1e-4 ``'0,0001'``.

    Any exponent is exact.  NaN and infinities keep Spark's text.
    """
    return comma_text(number_parts(c))
