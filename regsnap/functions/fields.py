"""Column expressions that turn one raw landed line into typed values.

Landed registry files are headerless text with ``;``-separated fields, each
wrapped in double quotes, where a quote inside a field is written twice and a
backslash is an ordinary character.  Every function here builds a native Spark
``Column`` so parsing stays inside the JVM (whole-stage codegen where Spark
supports it) and never crosses into Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field after its ';': text without quotes, and quoted parts, which may hold ';'.
# Nothing is tried twice, so a line takes time in proportion to its length.
FIELD = ';((?:[^";]++|"[^"]*+(?:"|$))*+)'

# Accepted share-capital text: plain digits, or digit groups of three joined by
# dots, optionally followed by a decimal comma and one or two digits.
AMOUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?$"

# Snapshot month text as it appears in file names.
MONTH_TOKEN_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(line: Column | str) -> Column:
    """Raw fields of a line, still quoted, split at separators outside quotes.

    A quote that is never closed keeps the rest of the line in its field.
    """
    return F.regexp_extract_all(F.concat(F.lit(";"), _col(line)), F.lit(FIELD), F.lit(1))


def unquote(field: Column | str) -> Column:
    """Drop the enclosing quotes of a quoted field and undouble inner quotes."""
    return _unquote_expr(_col(field))


def _unquote_expr(f: Column) -> Column:
    body = F.substring(f, F.lit(2), F.length(f) - F.lit(2))
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(f)


PARTS = "_parts"


def with_parts(df: DataFrame, *keep: str, line: str = "line") -> DataFrame:
    """Keep ``keep`` columns and add the line's raw fields as ``_parts``.

    The split runs once per line in its own projection; field expressions
    built on ``F.col(PARTS)`` then only index into the array (Catalyst does
    not merge a projection whose non-trivial result is used several times).
    """
    return df.select(*keep, split_line(line).alias(PARTS))


def parts() -> Column:
    return F.col(PARTS)


def evaluate_once(df: DataFrame, outside: tuple[str, ...] = ()) -> DataFrame:
    """Pass ``df``'s rows through a one-row generator so its expressions run once per row.

    A filter on a parsed column would otherwise be pushed below the parsing
    projection with the (regex) split inlined once per reference; a filter
    on a generator's output stays above the generator.  Columns named in
    ``outside`` are cheap (not built from the split) and pass beside the
    generator, so filters on them still reach below the split, down to the
    scan.
    """
    inner = [c for c in df.columns if c not in outside]
    out = df.select(*outside, F.inline(F.array(F.struct(*inner))))
    return out.select(*df.columns)


def all_fields(line: Column | str) -> Column:
    """Every field of the line, unquoted, in order; empty fields stay ''."""
    return F.transform(split_line(line), _unquote_expr)


def field_count(line: Column | str) -> Column:
    """Number of fields on the line (an empty line has one empty field)."""
    return F.size(split_line(line))


def field(parts: Column, position: int) -> Column:
    """Field at a 1-based position of a ``split_line`` array, unquoted.

    Missing trailing fields and empty fields both give NULL.
    """
    return F.nullif(_unquote_expr(F.get(parts, position - 1)), F.lit(""))


def raw_field(parts: Column, position: int) -> Column:
    """Like ``field`` but keeps an empty field as '' (NULL only when absent)."""
    return _unquote_expr(F.get(parts, position - 1))


def strip_leading(c: Column) -> Column:
    """Remove leading spaces and tabs, keep trailing ones; '' becomes NULL."""
    return F.nullif(F.regexp_replace(c, r"^[ \t]+", ""), F.lit(""))


def trim_blank(c: Column) -> Column:
    """Remove leading and trailing white space; '' becomes NULL."""
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(""))


def digits_to_long(c: Column) -> Column:
    """BIGINT when the text is all digits (and fits), else NULL."""
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def digits_to_int(c: Column) -> Column:
    """INT when the text is all digits (and fits), else NULL."""
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def is_amount(c: Column) -> Column:
    """True when the text has the accepted decimal-comma amount form."""
    return c.rlike(AMOUNT_PATTERN)


def parse_amount(c: Column) -> Column:
    """Decimal-comma amount as DECIMAL(15,2); wrong form or overflow gives NULL.

    ``1.234,56`` reads as 1234.56; ``12.5`` is ambiguous and rejected.
    """
    normalized = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(is_amount(c), normalized.try_cast("decimal(15,2)"))


def base_name(path: Column | str) -> Column:
    return F.substring_index(_col(path), "/", -1)


def month_token(path: Column | str) -> Column:
    """Text of the month in a landed file name: after the last '_', before the first '.'."""
    return F.substring_index(F.substring_index(base_name(path), "_", -1), ".", 1)


def parse_month(token: Column) -> Column:
    """First day of a ``yyyy-MM`` month token, NULL when unreadable."""
    return F.when(token.rlike(MONTH_TOKEN_PATTERN), F.to_date(F.concat(token, F.lit("-01"))))


def file_month(path: Column | str) -> Column:
    """Snapshot month (DATE) carried by a landed file name."""
    return parse_month(month_token(path))


def dataset_token(path: Column | str, tokens: list[str]) -> Column:
    """The first of ``tokens`` found in the base file name, else NULL."""
    name = base_name(path)
    expr = None
    for t in tokens:
        cond = name.contains(t)
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def as_text(c: Column) -> Column:
    """Render a typed value as text: plain integers, 2-decimal amounts, ISO dates."""
    return c.cast("string")
