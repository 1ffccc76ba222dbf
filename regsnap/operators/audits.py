"""Data-quality audits over the raw landed lines and the silver rows.

All audits are single scans with narrow expressions, plus at most one
aggregation keyed by what is being counted; none of them needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators import silver as S

# Characters that appear when UTF-8 text was decoded as Windows-1252 and
# encoded again: the C1 range as mapped by Windows-1252.
_CP1252_C1 = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
MANGLED_PATTERN = "�|[ÃÂ][\u0080-¿" + _CP1252_C1 + "]"

# A quoted raw field whose content ends in a backslash just before the closing quote.
BACKSLASH_BEFORE_QUOTE = r'^".*\\"$'

# Amount text (decimal comma) sitting where a two-digit code is expected.
AMOUNT_LIKE = r"^[0-9.]*[0-9],[0-9]{2}$"


def leading_space_names(lines: DataFrame, dataset: str, name_position: int) -> DataFrame:
    """Input rows whose raw name field begins with a space or tab, repeats included."""
    parts = fx.parts()
    name = fx.raw_field(parts, name_position)
    rows = fx.with_parts(lines, "source_file", "line_no").select(
        F.lit(dataset).alias("dataset"),
        "source_file",
        "line_no",
        fx.digits_to_long(fx.field(parts, 1)).alias("cnpj"),
        name.alias("raw_name"),
    )
    return fx.evaluate_once(rows).where(F.col("raw_name").rlike(r"^[ \t]"))


def names_with_quotes(companies: DataFrame) -> DataFrame:
    """Distinct company names that hold a double quote after parsing."""
    return (
        companies.where(F.col("razao_social").contains('"'))
        .select("cnpj", "data_origem_arquivo", "razao_social")
        .distinct()
    )


def merged_field_lines(company_lines: DataFrame) -> DataFrame:
    """Lines a backslash-escaping reader would merge, and names already holding ``";"``."""
    parts = fx.parts()
    backslash = F.exists(parts, lambda f: f.rlike(BACKSLASH_BEFORE_QUOTE))
    name = fx.strip_leading(fx.field(parts, 2))
    reason = F.when(backslash, F.lit("backslash_before_quote")).when(
        name.contains('";"'), F.lit("separator_in_name")
    )
    rows = fx.with_parts(company_lines, "source_file", "line_no", "line").select(
        "source_file", "line_no", "line", reason.alias("reason")
    )
    return fx.evaluate_once(rows).where(F.col("reason").isNotNull())


def shifted_columns(company_lines: DataFrame) -> DataFrame:
    """Rows whose qualification column holds an amount once read with backslash escaping.

    Reads each line the way a CSV reader with Spark's default escape
    character (backslash) does: a name ending in ``\\`` swallows the
    following separator, the next fields shift left and an amount such as
    ``0,00`` lands in the qualification column.  Returns the damaged rows
    with the shifted values next to the raw line.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(1, 8)])
    parsed = company_lines.select(
        "source_file",
        "line_no",
        "line",
        F.from_csv("line", schema.simpleString(), {"sep": ";", "quote": '"', "escape": "\\"}).alias("r"),
    )
    return parsed.where(F.col("r.f4").rlike(AMOUNT_LIKE)).select(
        "source_file",
        "line_no",
        "line",
        F.col("r.f2").alias("read_name"),
        F.col("r.f3").alias("read_natureza_juridica"),
        F.col("r.f4").alias("read_qualificao_responsavel"),
        F.col("r.f5").alias("read_capital_social"),
    )


def split_merged_names(companies: DataFrame) -> DataFrame:
    """Company names holding ';' split into parts, and the parts flattened back to text."""
    parts = F.split(F.col("razao_social"), ";", -1)
    return companies.where(F.col("razao_social").contains(";")).select(
        "cnpj",
        "data_origem_arquivo",
        "razao_social",
        parts.alias("parts"),
        F.translate(F.array_join(parts, ", "), "[]", "").alias("flattened"),
    )


def unreadable_amounts(company_lines: DataFrame) -> DataFrame:
    """Distinct non-empty capital texts silver cannot read as an amount, with row counts."""
    raw = fx.field(fx.parts(), 5)
    return (
        fx.evaluate_once(fx.with_parts(company_lines).select(raw.alias("raw_value")))
        .where(F.col("raw_value").isNotNull() & fx.parse_amount(F.col("raw_value")).isNull())
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unreadable_file_months(lines: DataFrame) -> DataFrame:
    """Landed files whose name carries no readable month, with their row counts."""
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.select(
        "source_file", fx.month_token("source_file").alias("token"), "rows"
    ).where(fx.parse_month(F.col("token")).isNull())


def key_faults(lines: DataFrame, dataset: str) -> DataFrame:
    """Count of raw keys that are missing, not digits, or not eight digits long."""
    key = fx.field(fx.parts(), 1)
    fault = (
        F.when(key.isNull(), F.lit("missing"))
        .when(~key.rlike(fx.DIGITS_PATTERN), F.lit("not_digits"))
        .when(F.length(key) != 8, F.lit("wrong_length"))
    )
    return (
        fx.evaluate_once(fx.with_parts(lines).select(fault.alias("fault")))
        .where(F.col("fault").isNotNull())
        .groupBy("fault")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dataset).alias("dataset"), "fault", "rows")
    )


def is_mangled(name: Column) -> Column:
    """Name shows a wrong character-set round trip (replacement char or Ã/Â + C1 character)."""
    return name.rlike(MANGLED_PATTERN)


def mangled_names(rows: DataFrame, dataset: str, name_col: str) -> DataFrame:
    return (
        rows.where(is_mangled(F.col(name_col)))
        .select(F.lit(dataset).alias("dataset"), "cnpj", "data_origem_arquivo", F.col(name_col).alias("name"))
        .distinct()
    )


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct line numbers and texts, re-landed and repeated rows."""
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_line_nos"),
        F.count_distinct("line").alias("distinct_lines"),
    )
    return per_file.select(
        "source_file",
        "rows",
        "distinct_line_nos",
        "distinct_lines",
        (F.col("rows") - F.col("distinct_line_nos")).alias("relanded"),
        (F.col("distinct_line_nos") - F.col("distinct_lines")).alias("repeated_records"),
    )


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Sorted array of the labels whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(label)) for c, label in checks])))


PROVENANCE_COLUMNS = ("source_file", "line_no", "line", "landed_at")
DEFAULT_AS_OF = "2025-01-31"


def _checked(raw: DataFrame, reasons: Column, silver: list[Column]) -> DataFrame:
    checked = raw.select(
        *PROVENANCE_COLUMNS,
        fx.digits_to_long(F.col("cnpj")).alias("cnpj"),
        reasons.alias("reasons"),
        F.struct(*silver).alias("silver"),
    )
    return fx.evaluate_once(checked).select(
        *PROVENANCE_COLUMNS, "cnpj", (F.size("reasons") == 0).alias("accepted"), "reasons", "silver"
    )


def validate_company_lines(company_lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every company line with its list of problems; accepted when the list is empty.

    The same single pass over the line also types it, in the ``silver``
    struct, so accepted rows are written to silver without splitting the
    line again.
    """
    raw = S.raw_records(company_lines, L.COMPANY_RAW_FIELDS, ("line_no", "line", "landed_at"), count_fields=True)
    key, capital = F.col("cnpj"), F.col("capital_social")
    month = fx.file_month("source_file")
    reasons = F.when(F.col("field_count") < L.COMPANY_FIELDS, F.array(F.lit("too_few_fields"))).otherwise(
        _reasons(
            (key.isNull(), "missing:cnpj"),
            (key.isNotNull() & ~key.rlike(fx.DIGITS_PATTERN), "invalid:cnpj"),
            (capital.isNotNull() & fx.parse_amount(capital).isNull(), "invalid:capital_social"),
            (month.isNull(), "invalid:data_origem_arquivo"),
        )
    )
    return _checked(raw, reasons, S.company_columns(as_of))


def validate_partner_lines(partner_lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every partner line with its list of problems; an empty name is not a problem.

    Like the company check, the line is typed in the same pass (``silver``).
    """
    raw = S.raw_records(partner_lines, L.PARTNER_RAW_FIELDS, ("line_no", "line", "landed_at"), count_fields=True)
    key, kind, document = F.col("cnpj"), F.col("tipo_socio"), F.col("documento_socio")
    month = fx.file_month("source_file")
    reasons = F.when(F.col("field_count") < 5, F.array(F.lit("too_few_fields"))).otherwise(
        _reasons(
            (key.isNull(), "missing:cnpj"),
            (key.isNotNull() & ~key.rlike(fx.DIGITS_PATTERN), "invalid:cnpj"),
            (~F.coalesce(kind.isin("1", "2", "3"), F.lit(False)), "invalid:tipo_socio"),
            (document.isNull(), "missing:documento_socio"),
            (month.isNull(), "invalid:data_origem_arquivo"),
        )
    )
    return _checked(raw, reasons, S.partner_columns(as_of))
