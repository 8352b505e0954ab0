"""Parsing and column type inference for delivered CSV files, stored as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.delimited import (
    DECIMAL,
    INTEGER,
    NULL_MARKERS,
    marker_to_null,
    split_csv_fields,
)
from riskframe.operators.copies import deduplicate_by_key
from riskframe.operators.joins import lookup
from riskframe.runtime import materialize
from riskframe.sources.schemas import CSV_LINES
from riskframe.sources.store import Store

LINE_KEY = ["file_name", "line_no"]
ACCEPTED = "accepted"
LINEAGE_SCHEMA = StructType([CSV_LINES[name] for name in (*LINE_KEY, "written_at")])
QUARANTINE_SCHEMA = StructType(
    [*LINEAGE_SCHEMA, StructField("outcome", StringType()), CSV_LINES["line_text"]]
)


def select_feed_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Return the deduplicated lines of one feed, excluding headers. Also supports streaming DataFrames."""
    return deduplicate_by_key(
        lines_df.filter((F.col("feed_name") == feed) & (F.col("line_no") > 1)), LINE_KEY
    )


def _parse_value_sql(raw_expr: str, field: StructField) -> str:
    """Build SQL that parses text as the field's declared type. Malformed or non-finite numbers become null."""
    cast_expr = f"try_cast({raw_expr} as {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"if({raw_expr} rlike r'{INTEGER}', {cast_expr}, null)"
    if isinstance(field.dataType, NumericType):
        return f"if({raw_expr} rlike r'{DECIMAL}' and abs({cast_expr}) < double('inf'), {cast_expr}, null)"
    return raw_expr


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the columns of ``schema`` plus an ``outcome``. Values are only valid for accepted lines.

    The outcome is the first match among 'field_count', 'missing_integer', 'bad_number' and 'accepted'.
    Materialize the result before filtering on it: Spark would otherwise split each line again for every column.
    """
    raw_exprs = {
        field.name: f"get(_fields, {position})" for position, field in enumerate(schema)
    }
    split_df = lines_df.withColumn(
        "_fields", F.transform(split_csv_fields(F.col("line_text")), marker_to_null)
    )
    typed_df = split_df.selectExpr(
        *LINEAGE_SCHEMA.names,
        "line_text",
        "_fields",
        *(f"{_parse_value_sql(raw_exprs[f.name], f)} as {f.name}" for f in schema),
    )
    missing_checks = [
        f"{raw_exprs[f.name]} is null"
        for f in schema
        if isinstance(f.dataType, IntegralType)
    ]
    numeric_columns = [f.name for f in schema if isinstance(f.dataType, NumericType)]
    malformed_checks = [
        f"{raw_exprs[name]} is not null and {name} is null" for name in numeric_columns
    ]
    outcome_expr = f"""case when not array_size(_fields) <=> {len(schema)} then 'field_count'
                       when array_contains(array({", ".join(["false", *missing_checks])}), true) then 'missing_integer'
                       when array_contains(array({", ".join(["false", *malformed_checks])}), true) then 'bad_number'
                       else '{ACCEPTED}' end as outcome"""
    return typed_df.selectExpr(
        *LINEAGE_SCHEMA.names, outcome_expr, "line_text", *schema.names
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome") != ACCEPTED).select(
        QUARANTINE_SCHEMA.names
    )


def line_outcomes(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union accepted and quarantined lines. Data columns are null for quarantined lines."""
    outcomes_df = accepted_df.withColumn("outcome", F.lit(ACCEPTED))
    return outcomes_df.unionByName(
        rejected_df.drop("line_text"), allowMissingColumns=True
    )


def append_new_lines(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Append the lines not already in a stored table and return the full table."""
    existing_keys_df = store.load_all(name, df.schema).select(LINE_KEY)
    store.save(name, df.join(existing_keys_df, LINE_KEY, "left_anti"))
    return store.load_all(name, df.schema)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count null, integer, decimal and text values per feed and column, and infer each column's type.

    Repeated headers and lines whose field count differs from their file's header are ignored.
    """
    split_df = lines_df.withColumn("fields", split_csv_fields(F.col("line_text")))
    headers_df = materialize(
        split_df.filter("line_no = 1").dropDuplicates(["file_name"])
    )
    layouts_df = headers_df.selectExpr(
        "file_name", "line_text as header", "array_size(fields) as width"
    )
    column_names_df = headers_df.select(
        "file_name", F.posexplode("fields").alias("position", "column_name")
    )

    body_df = lookup(
        lines_df.filter("line_no > 1").dropDuplicates(LINE_KEY),
        layouts_df,
        ["file_name"],
        "inner",
    )
    body_df = body_df.filter("line_text != header").withColumn(
        "fields", split_csv_fields(F.col("line_text"))
    )
    fields_df = body_df.selectExpr(
        "feed_name",
        "file_name",
        "posexplode(if(array_size(fields) = width, fields, null)) as (position, field)",
    )
    value_type_expr = f"""case when field in {NULL_MARKERS} then 'null' when field rlike r'{INTEGER}' then 'integer'
                    when field rlike r'{DECIMAL}' then 'decimal' else 'text' end as kind"""
    counts_df = (
        fields_df.groupBy("feed_name", "file_name", "position", F.expr(value_type_expr))
        .count()
        .join(column_names_df, ["file_name", "position"])
        .groupBy("feed_name", "column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{k}', count, 0)) as n_{k}")
                for k in ("null", "integer", "decimal", "text")
            )
        )
    )
    column_type_expr = "case when n_text > 0 then 'string' when n_decimal + n_null > 0 then 'float' else 'integer' end"
    return counts_df.withColumn("inferred_type", F.expr(column_type_expr))
