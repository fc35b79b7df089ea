"""CSV sources and sinks with the missing-value conventions of spreadsheet-style exports.

Text exports mark missing values with a family of tokens (``NA``, ``N/A``, ``nan`` ...). Spark's
CSV reader keeps those as strings, so files are read as text, the tokens are nulled, and only
then are types applied: either a given schema, or one chosen by a single aggregation that tries
each candidate type on every column at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values read as missing, as spreadsheet and dataframe tools write them.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_INTEGER_PATTERN = r"^-?[0-9]+$"
_DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_BOOLEAN_VALUES = ["True", "False", "TRUE", "FALSE", "true", "false"]


def read_csv_text(spark: SparkSession, path: str, header: bool = True, multi_line: bool = False) -> DataFrame:
    """Read a CSV (plain or gzip, chosen by extension) with every field as a string.

    ``escape='"'`` makes doubled quotes inside quoted fields read correctly, and leading and
    trailing spaces are kept so that padded values stay visible to validation. With
    ``multi_line``, quoted fields may hold line breaks; each file is then read by one task.
    """
    return (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def is_missing_token(c: Column, trim: bool = False) -> Column:
    """True where the field is NULL or one of the missing-value tokens."""
    value = F.trim(c) if trim else c
    return c.isNull() | value.isin(MISSING_TOKENS)


def null_missing_tokens(df: DataFrame, columns=None, trim: bool = False) -> DataFrame:
    """Replace missing-value tokens by NULL in string columns (all string columns by default)."""
    columns = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns(
        {c: F.when(~is_missing_token(F.col(c), trim), F.col(c)) for c in columns}
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Choose ``bigint``, ``double``, ``boolean`` or ``string`` for each text column.

    One aggregation counts, per column, the non-null fields and those that parse as each type;
    a column takes the narrowest type every non-null field parses as. An all-null column stays
    a string.
    """
    aggs = []
    for c in df.columns:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.rlike(_INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias(f"{c}__l"),
            F.count_if(v.try_cast("double").isNotNull() & v.rlike(r"^\s*[-+0-9.eE]+\s*$")).alias(f"{c}__d"),
            F.count_if(v.isin(_BOOLEAN_VALUES)).alias(f"{c}__b"),
        ]
    row = df.agg(*aggs).first().asDict()
    types = {}
    for c in df.columns:
        n = row[f"{c}__n"]
        if n == 0:
            types[c] = "string"
        elif row[f"{c}__l"] == n:
            types[c] = "bigint"
        elif row[f"{c}__d"] == n:
            types[c] = "double"
        elif row[f"{c}__b"] == n:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given SQL type names; unparseable fields become NULL."""
    exprs = {}
    for c, t in types.items():
        if t == "boolean":
            exprs[c] = F.lower(F.col(c)) == F.lit("true")
            exprs[c] = F.when(F.col(c).isNotNull(), exprs[c])
        elif t != "string":
            exprs[c] = F.trim(F.col(c)).try_cast(t)
    return df.withColumns(exprs) if exprs else df


def csv_scan(spark: SparkSession, path: str, schema: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV with a header, null the missing-value tokens and type the columns.

    With ``schema`` (column name to SQL type name) those types are applied; otherwise they are
    inferred with :func:`infer_types`. Dates stay text, as they are never parsed.
    """
    text = null_missing_tokens(read_csv_text(spark, path))
    return apply_types(text, schema or infer_types(text))


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header and no index column, one part file per partition.

    Quotes are escaped by doubling, empty strings stay distinguishable from NULL, and spaces are
    written as they are.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


@dataclass(frozen=True)
class TextField:
    """How one text column is validated and typed.

    ``kind`` is ``integer`` (optional minus and digits), ``decimal`` (digits with at most one
    point and an optional minus) or ``text`` (kept exactly). ``domain`` lists the allowed
    numeric values and ``required`` forbids NULL.
    """

    name: str
    kind: str = "text"
    domain: tuple = ()
    required: bool = False


@dataclass(frozen=True)
class TextSchema:
    """An ordered list of :class:`TextField` describing a text table."""

    fields: list[TextField] = field(default_factory=list)

    def sql_type(self, f: TextField) -> str:
        return {"integer": "bigint", "decimal": "double"}.get(f.kind, "string")


# The model job's passenger file: numbers arrive as text and must parse before modelling.
PASSENGER_TEXT_SCHEMA = TextSchema(
    [
        TextField("PassengerId", "integer", required=True),
        TextField("Survived", "integer", domain=(0, 1)),
        TextField("Pclass", "integer", domain=(1, 2, 3)),
        TextField("Name"),
        TextField("Sex"),
        TextField("Age", "decimal"),
        TextField("SibSp", "integer"),
        TextField("Parch", "integer"),
        TextField("Ticket"),
        TextField("Fare", "decimal"),
        TextField("Cabin"),
        TextField("Embarked"),
    ]
)


def _field_checks(f: TextField) -> tuple[Column, Column, Column]:
    """(is missing, failed check, typed value) expressions for one text field."""
    raw = F.col(f.name)
    missing = is_missing_token(raw, trim=True)
    trimmed = F.trim(raw)
    if f.kind == "text":
        typed = F.when(~missing, raw)
        bad = F.lit(False)
    else:
        pattern = _INTEGER_PATTERN if f.kind == "integer" else _DECIMAL_PATTERN
        sql_type = "bigint" if f.kind == "integer" else "double"
        parsed = trimmed.try_cast(sql_type)
        bad = ~missing & (~trimmed.rlike(pattern) | parsed.isNull())
        if f.domain:
            bad = bad | (~missing & parsed.isNotNull() & ~parsed.isin(list(f.domain)))
        typed = F.when(~missing & ~bad, parsed)
    if f.required:
        bad = bad | missing
    return missing, F.coalesce(bad, F.lit(False)), typed


def validate_text_table(df: DataFrame, schema: TextSchema = PASSENGER_TEXT_SCHEMA):
    """Split a text table into typed rows that pass every check and quarantined raw rows.

    Returns ``(typed, quarantined)``. ``typed`` has one column per schema field, typed;
    ``quarantined`` keeps every raw field plus ``failed_columns``, the names of the fields that
    failed. Both come from one scan; nothing is collected.
    """
    checks = {f.name: _field_checks(f) for f in schema.fields}
    failed = F.filter(
        F.array(*[F.when(checks[f.name][1], F.lit(f.name)) for f in schema.fields]),
        lambda x: x.isNotNull(),
    )
    flagged = df.withColumn("failed_columns", failed)
    typed = flagged.where(F.size("failed_columns") == 0).select(
        *[checks[f.name][2].cast(schema.sql_type(f)).alias(f.name) for f in schema.fields]
    )
    quarantined = flagged.where(F.size("failed_columns") > 0)
    return typed, quarantined


def parse_quality(df: DataFrame, schema: TextSchema = PASSENGER_TEXT_SCHEMA) -> DataFrame:
    """Per column: rows, missing tokens, non-missing fields failing their check, padded fields.

    All counts come from a single aggregation over the table.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in schema.fields:
        missing, bad, _ = _field_checks(
            TextField(f.name, f.kind, f.domain, required=False)
        )
        raw = F.col(f.name)
        aggs += [
            F.count_if(missing).alias(f"{f.name}__m"),
            F.count_if(bad).alias(f"{f.name}__i"),
            F.count_if(raw.startswith(" ") | raw.endswith(" ")).alias(f"{f.name}__p"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("n_rows"),
            F.col(f"`{f.name}__m`").alias("n_missing"),
            F.col(f"`{f.name}__i`").alias("n_invalid"),
            F.col(f"`{f.name}__p`").alias("n_padded"),
        )
        for f in schema.fields
    ]
    return wide.select(F.inline(F.array(*rows)))
