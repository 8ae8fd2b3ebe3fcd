"""Column expressions shared by the jobs: seeded hashing, text cleaning, calendar parts.

All are JVM-side expressions that stay inside whole-stage code generation,
except ``nfkc`` which needs Python's Unicode tables and runs as a vectorised
pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII punctuation, as Python's string.punctuation lists it.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

HASH_SPACE = 16 ** 8


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_bucket(seed: int, *cols: str | Column) -> Column:
    """First 8 hex digits of md5('seed:c1:c2...') as an integer in [0, 16^8).

    The value depends only on the seed and the row's ids, so splits and samples
    do not change with partitioning or row order, and SQL engines can repeat it.
    """
    parts: list[Column] = [F.lit(f"{seed}")]
    for c in cols:
        parts += [F.lit(":"), _c(c).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long")


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """``hash_bucket`` scaled to [0, 1)."""
    return hash_bucket(seed, *cols) / F.lit(float(HASH_SPACE))


def strip_punctuation(col: str | Column) -> Column:
    """Delete every ASCII punctuation character."""
    return F.translate(_c(col), ASCII_PUNCTUATION, "")


def normalize_text(col: str | Column, strip_escapes: bool = True) -> Column:
    """Clean a title: drop literal escape runs, punctuation, extra space; lower-case.

    In order: delete matches of ``x``, a word character, a digit and the
    following non-space characters (escape runs such as ``\\xe2\\x9d``),
    delete ASCII punctuation, collapse white-space runs to one space and
    lower-case. There is no trimming. Apply ``nfkc`` afterwards for Unicode
    normal form KC.
    """
    c = _c(col)
    if strip_escapes:
        c = F.regexp_replace(c, r"x\w\d\S+", "")
    c = strip_punctuation(c)
    c = F.regexp_replace(c, r"\s+", " ")
    return F.lower(c)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode normal form KC, applied to an Arrow batch at a time."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def number_signature(col: str | Column) -> Column:
    """All digit runs of the text, in order, joined by single spaces."""
    return F.array_join(F.regexp_extract_all(_c(col), F.lit(r"(\d+)"), 1), " ")


def word_tokens(col: str | Column) -> Column:
    """Lower-cased runs of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(r"([\p{L}\p{N}_]{2,})"), 1)


def alphabetic_words(col: str | Column) -> Column:
    """Punctuation stripped, lower-cased, alphabetic words of 2+ letters, space-joined."""
    words = F.split(F.lower(strip_punctuation(col)), r"\s+")
    return F.array_join(F.filter(words, lambda w: w.rlike(r"^\p{L}{2,}$")), " ")


def title_case(col: str | Column) -> Column:
    """``&amp;`` becomes ``and``; the first letter of each run of letters is capitalised.

    Unlike ``initcap``, a letter after an apostrophe or hyphen starts a new run,
    so ``o'brien-smith`` gives ``O'Brien-Smith``.
    """
    c = F.regexp_replace(_c(col), "&amp;", "and")
    parts = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(parts, lambda p: F.concat(
        F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))), "")


def last_segment(col: str | Column, sep: str = ",") -> Column:
    """Trimmed, lower-cased last ``sep``-separated part, without ASCII punctuation."""
    return F.lower(strip_punctuation(F.trim(F.substring_index(_c(col), sep, -1))))


def contains_flag(col: str | Column, word: str) -> Column:
    """1 when the lower-cased text contains ``word``; null text gives 0."""
    return F.coalesce(F.lower(_c(col)).contains(word.lower()).cast("int"), F.lit(0))


def build_path(id_col: str | Column, directory: str, width: int = 6,
               suffix: str = "") -> Column:
    """Zero-padded id inside a directory; ids longer than ``width`` are kept whole."""
    return F.concat(F.lit(directory.rstrip("/") + "/"),
                    F.format_string(f"%0{width}d", _c(id_col).cast("long")), F.lit(suffix))


def parse_dates(col: str | Column, formats: Sequence[str] = ("yyyy-MM-dd", "yyyyMMdd",
                                                             "d/M/yyyy")) -> Column:
    """First format that parses, as a date; null when none does."""
    c = _c(col)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in formats])


def season(ts: str | Column) -> Column:
    """0 winter (Dec-Feb), 1 spring, 2 summer, 3 autumn."""
    return F.floor(F.pmod(F.month(_c(ts)), F.lit(12)) / 3).cast("int")


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Year, month, ISO week, day of year, day, weekday (Monday 0), hour and season."""
    c = _c(ts)
    return {"year": F.year(c), "month": F.month(c), "week": F.weekofyear(c),
            "day_of_year": F.dayofyear(c), "day": F.dayofmonth(c),
            "weekday": F.weekday(c), "hour": F.hour(c), "season": season(c)}


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from start to end; negative when end comes first."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def elapsed_hour(seconds: str | Column) -> Column:
    """Hour of day from seconds elapsed since a midnight."""
    return F.pmod(F.floor(_c(seconds) / 3600), F.lit(24)).cast("int")


def clamp(col: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi] keeping nulls null (``least``/``greatest`` would not)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def cut(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; null outside all bins."""
    c = _c(col)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null (no error under ANSI mode)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def interp_quantile(col: str | Column, q: float) -> Column:
    """Exact quantile with linear interpolation between order statistics."""
    return F.percentile(_c(col), F.lit(q))


def period_end(year: str | Column, label: str | Column, names: Mapping[str, int],
               months_per_period: int = 1) -> Column:
    """Last day of the period a year and a local period name denote.

    ``names`` maps each period name (a month or quarter in any language) to
    its 1-based number; quarters use ``months_per_period=3``.
    """
    lookup = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    num = F.try_element_at(lookup, F.lower(F.trim(_c(label))))
    first_month = (num - 1) * months_per_period + 1
    start = F.make_date(_c(year).cast("int"), first_month.cast("int"), F.lit(1))
    return F.last_day(F.add_months(start, months_per_period - 1))


def ratio_features(specs: Mapping[str, tuple[str, str, float]]) -> dict[str, Column]:
    """Scaled ratios ``out = scale x num / den``; a zero or missing denominator gives null.

    Example: ``{"floor_share": ("level", "levels", 1.0)}``.
    """
    return {out: F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(scale)
            for out, (num, den, scale) in specs.items()}


def row_totals(cols: Sequence[str], prefix: str = "row_") -> dict[str, Column]:
    """Row-wise sum, mean, min and max over columns, and each part's share of the sum.

    Nulls are skipped; the mean divides by the non-null parts.
    """
    parts = [F.col(c).cast("double") for c in cols]
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
    present = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
    out = {f"{prefix}sum": total, f"{prefix}mean": F.try_divide(total, present),
           f"{prefix}min": F.least(*parts), f"{prefix}max": F.greatest(*parts)}
    out.update({f"{c}_share": F.try_divide(F.col(c).cast("double"), total) for c in cols})
    return out


def math_transform(col: str | Column, kind: str, digits: int = 2) -> Column:
    """log (null for non-positive values), exp, sqrt (null for negatives), square, abs or round."""
    c = _c(col).cast("double")
    if kind == "log":
        return F.when(c > 0, F.log(c))
    if kind == "log1p":
        return F.when(c > -1, F.log1p(c))
    if kind == "exp":
        return F.exp(c)
    if kind == "sqrt":
        return F.when(c >= 0, F.sqrt(c))
    if kind == "square":
        return c * c
    if kind == "abs":
        return F.abs(c)
    if kind == "round":
        return F.round(c, digits)
    raise ValueError(f"unknown transform {kind!r}")


def concat_vectors(cols: Sequence[str | Column]) -> Column:
    """Append numeric array blocks into one array (for ``array_to_vector`` or assemblers)."""
    return F.concat(*[_c(c).cast("array<double>") for c in cols])


def volume_tiers(df, key: str, value: str, n: int = 10):
    """Per-key totals of ``value`` cut into ``n`` equal-width tiers numbered from 0.

    A key's tier is the least i with total <= lo + (i + 1)(hi - lo)/n, lo and
    hi being the least and greatest totals (tier 0 when they are equal). The
    totals are one grouped aggregate; lo and hi are two numbers.
    """
    totals = df.groupBy(key).agg(F.sum(value).alias("total"))
    lo, hi = totals.agg(F.min("total"), F.max("total")).first()
    if lo is None or hi == lo:
        return totals.withColumn("tier", F.lit(0))
    width = (float(hi) - float(lo)) / n
    tier = F.greatest(F.lit(0), F.ceil((F.col("total") - F.lit(float(lo))) / F.lit(width)) - 1)
    return totals.withColumn("tier", F.least(tier, F.lit(n - 1)).cast("int"))
