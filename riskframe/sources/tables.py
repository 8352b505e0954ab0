"""Typed readers for the lender's tables, stored as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.columns import IS_TRAIN, replace_columns, require_columns
from riskframe.functions.delimited import NULL_MARKERS, split_csv_fields
from riskframe.functions.literals import quoted, text_sql
from riskframe.functions.names import sanitise_column_names
from riskframe.runtime import materialize
from riskframe.sources.files import FileSystemClient
from riskframe.sources.schemas import TABLES
from riskframe.sources.versions import VersionedDirectory

DEBUG_ROWS = 10_000

# Use a header row, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Find the file or directory NAME.parquet or NAME.csv in ``data_dir``, ignoring case. Return None if absent."""
    fs = FileSystemClient(spark, data_dir)
    if fs.exists(f"{data_dir}/{name}.parquet"):
        return f"{data_dir}/{name}.parquet"
    candidates = (f"{name}.parquet", f"{name}.csv")
    return next(
        (
            f"{data_dir}/{entry}"
            for entry in fs.names(data_dir)
            if entry.lower() in candidates
        ),
        None,
    )


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    location = find_table(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    return location


def read_table(
    spark: SparkSession, data_dir: str, name: str, row_limit: int | None = None
) -> DataFrame:
    """Read a table from ``data_dir``, requiring all of its declared columns. ``row_limit`` is for debug runs."""
    location = table_location(spark, data_dir, name)
    read_fn = read_csv if location.lower().endswith(".csv") else read_parquet
    df = require_columns(
        read_fn(spark, location, TABLES[name]), TABLES[name].names, location
    )
    # Materialize the limited rows so that every downstream step sees the same ones.
    return df if row_limit is None else materialize(df.limit(row_limit))


def read_applications(
    spark: SparkSession, data_dir: str, row_limit: int | None = None
) -> DataFrame:
    """Read labelled and unlabelled applications into one DataFrame with an ``is_train`` flag."""
    train_df = read_table(spark, data_dir, "application_train", row_limit)
    test_df = read_table(spark, data_dir, "application_test", row_limit)
    return union_train_test(train_df, test_df)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union two DataFrames by name with a leading ``is_train`` flag. Missing columns are filled with nulls."""
    train_df = train_df.selectExpr(f"true as {IS_TRAIN}", "*")
    test_df = test_df.selectExpr(f"false as {IS_TRAIN}", "*")
    return train_df.unionByName(test_df, allowMissingColumns=True)


def has_input(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> bool:
    """Return whether the input for :func:`read_input` exists."""
    return (
        FileSystemClient(spark, location).exists(location)
        if location
        else find_table(spark, data_dir, name) is not None
    )


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    location: str | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a table from ``location`` if given, otherwise from ``data_dir``, and check for the ``required`` columns.

    Other declared columns are optional. If ``location`` is the versioned output of another job, its latest
    committed version is read.
    """
    location = (
        _resolve_latest_version(spark, location)
        if location
        else table_location(spark, data_dir, name)
    )
    is_csv = (
        ".csv"
        in (
            FileSystemClient(spark, location).first_data_file(location) or location
        ).lower()
    )
    return require_columns(
        (read_csv if is_csv else read_parquet)(spark, location, TABLES[name]),
        required,
        location,
    )


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read all columns, casting those in ``schema`` to their declared types and other numerics to float or bigint."""
    df = _normalize_column_names(spark.read.parquet(location))
    types = {
        field.name: "float"
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    }
    types |= {
        field.name: "bigint"
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    }
    types |= {field.name: field.dataType.simpleString() for field in schema}
    casts = {
        c: f"cast({quoted(c)} as {types[c]})"
        for c, dtype in df.dtypes
        if types.get(c, dtype) != dtype
    }
    return replace_columns(df, casts) if casts else df


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase and sanitise column names so that they need no quoting."""
    names = sanitise_column_names(name.lower() for name in df.columns)
    return df if names == df.columns else df.toDF(*names)


def _resolve_latest_version(spark: SparkSession, location: str) -> str:
    fs = FileSystemClient(spark, location)
    if not fs.exists(location):
        raise FileNotFoundError(f"There is no table at {location}")
    versions = VersionedDirectory(fs, location.rstrip("/"))
    return versions.newest_path() if versions.numbers() else location


def _read_raw_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read all fields as strings, validating the raw lines first because Spark's reader accepts unclosed quotes.

    ``multiLine`` is enabled only when quoted fields contain line breaks, because it makes files non-splittable.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    records = reader.csv(location)
    lines = spark.read.text(location).filter("value != ''")
    lines = lines.select(
        "value",
        F.input_file_name().alias("file"),
        F.array_size(split_csv_fields(lines.value)).alias("n"),
    )
    file_checks = lines.groupBy("file").agg(
        F.expr("any(n is null) as spans_lines"),
        F.expr(
            """sum(length(value) - length(replace(value, '"'))) % 2 = 1 as unpaired"""
        ),
        F.expr(f"any(n != {len(records.columns)}) as miscounted"),
    )
    is_multiline, unclosed_quote_file, bad_field_count_file = file_checks.selectExpr(
        "any(spans_lines)",
        "min(if(spans_lines and unpaired, file, null))",
        "min(if(miscounted, file, null))",
    ).first()
    if unclosed_quote_file:
        raise ValueError(f"{unclosed_quote_file} leaves a quote open")
    if is_multiline:
        return reader.options(
            multiLine=True, columnPruning=False, unescapedQuoteHandling="RAISE_ERROR"
        ).csv(location)
    if bad_field_count_file:
        raise ValueError(
            f"{bad_field_count_file} has a record with other than {len(records.columns)} fields"
        )
    return records


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header. Column names are lowercased, sanitised and matched to ``schema`` in any order.

    A malformed number or a null in a non-nullable integer column fails the job with the column name. An unclosed
    quote or a wrong field count fails it with the file name. Undeclared columns are inferred as bigint if all values
    are integers, float if they are otherwise numeric or all null, and string in any other case.
    """
    raw_df = _normalize_column_names(_read_raw_csv(spark, location))
    df = replace_columns(
        raw_df,
        {
            c: f"if({quoted(c)} in {NULL_MARKERS}, null, {quoted(c)})"
            for c in raw_df.columns
        },
    )
    fields = {field.name: field for field in schema}
    fields.update(
        _infer_fields(df, [name for name in df.columns if name not in fields])
    )
    return df.selectExpr(*(_cast_field_sql(fields[name]) for name in df.columns))


def _infer_fields(df: DataFrame, names: list[str]) -> dict[str, StructField]:
    if not names:
        return {}
    counts_template = "array(count({0}), count(try_cast({0} as float)), count(try_cast({0} as bigint)))"
    counts = df.selectExpr(
        *(counts_template.format(quoted(name)) for name in names)
    ).first()
    types = (
        (
            StringType()
            if n_numeric < n_non_null
            else LongType() if 0 < n_integer == n_non_null else FloatType()
        )
        for n_non_null, n_numeric, n_integer in counts
    )
    return {name: StructField(name, dtype) for name, dtype in zip(names, types)}


def _cast_field_sql(field: StructField) -> str:
    name = quoted(field.name)
    dtype = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        return name
    error_prefix = text_sql(
        f"Column {field.name} needs a value of type {dtype}, but holds "
    )
    cast_sql = f"coalesce(try_cast({name} as {dtype}), raise_error({error_prefix} || coalesce({name}, 'none')))"
    allows_null = field.nullable or not isinstance(field.dataType, IntegralType)
    return (
        f"if({name} is null, null, {cast_sql}) as {name}"
        if allows_null
        else f"{cast_sql} as {name}"
    )
