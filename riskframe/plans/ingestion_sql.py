"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.ingestion`."""

from pyspark.sql.types import FractionalType, IntegralType, StructType

from riskframe.plans.common_sql import APPLICANTS, columns_of_type, format_each
from riskframe.sources.schemas import APPLICATION_TEST, BUREAU, RAW_TABLES

_NULL_MARKERS = "('', 'NA', 'NaN', 'null')"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD = '(?:"((?:[^"]|"")*)")?([^,"][^,]*)?,'

# Deduplicated CSV lines split into unquoted ``fields``, which is null if the line has an unclosed quote.
_LINES = f"""(
    select *, if(regexp_full_match(line_text || ',', '({_FIELD})*'), list_transform(
        list_transform(regexp_extract_all(line_text || ',', '{_FIELD}'), lambda raw:
            replace(regexp_extract(raw, '{_FIELD}', 1), '""', '"') || regexp_extract(raw, '{_FIELD}', 2)),
        lambda field: if(field in {_NULL_MARKERS}, null, field)), null) as fields
    from (select distinct * from csv_lines))"""


def parsed_feed(feed: str, schema: StructType) -> str:
    """Build SQL that parses a feed, returning each line's ``outcome`` and, if accepted, typed values and ``n_null``."""
    raw_exprs = {
        field.name: f"fields[{position}]" for position, field in enumerate(schema, 1)
    }
    cast_exprs = {
        field.name: f"try_cast({raw_exprs[field.name]} as {field.dataType.simpleString()})"
        for field in schema
    }
    integer_columns = columns_of_type(schema, IntegralType)
    patterns = dict.fromkeys(integer_columns, _INTEGER) | dict.fromkeys(
        columns_of_type(schema, FractionalType), _DECIMAL
    )
    numeric_checks = (
        f"({raw_exprs[name]} is null or regexp_full_match({raw_exprs[name]}, '{pattern}') and isfinite({cast_exprs[name]}) is true)"
        for name, pattern in patterns.items()
    )
    return f"""(
        select file_name, line_no, written_at, outcome,
               {", ".join(f"if(outcome = 'accepted', {cast_exprs[name]}, null) as {name}" for name in schema.names)},
               if(outcome = 'accepted', len(fields) - list_count(fields), null)::int as n_null
        from (select *, case when len(fields) is distinct from {len(schema)} then 'field_count'
                             when {format_each("{0} is null", map(raw_exprs.get, integer_columns), " or ")} then 'missing_integer'
                             when {" and ".join(numeric_checks)} then 'accepted' else 'bad_number' end as outcome
              from {_LINES} where feed_name = '{feed}' and line_no > 1))"""


INGEST_APPLICATION_FILES = f"""
select file_name, line_no, outcome, sk_id_curr, name_type_suite, organization_type, days_birth, amt_credit,
       ext_source_3, amt_req_credit_bureau_year, n_null
from {parsed_feed("application", APPLICATION_TEST)}
"""

INFER_FILE_COLUMN_TYPES = f"""
with lines as {_LINES},
named as (
    select body.feed_name, unnest(header.fields) as column_name, unnest(body.fields) as field
    from lines body join lines header on body.file_name = header.file_name and header.line_no = 1
    where body.line_no > 1 and body.line_text <> header.line_text and len(body.fields) = len(header.fields))
select feed_name, column_name, count(*) - count(field) as n_null,
       count(*) filter (regexp_full_match(field, '{_INTEGER}')) as n_integer,
       count(*) filter (regexp_full_match(field, '{_DECIMAL}')) - n_integer as n_decimal,
       count(field) - n_integer - n_decimal as n_text,
       case when n_text > 0 then 'string' when n_decimal + n_null > 0 then 'float' else 'integer' end as inferred_type
from named group by feed_name, column_name
"""

BUREAU_REFRESH_UPSERT = f"""
with versions as (
    from bureau union all by name from {parsed_feed("bureau", BUREAU)} where outcome = 'accepted')
select sk_id_bureau, sk_id_curr, credit_active, credit_type,
       {format_each("if(isnan({0}), null, {0}) as {0}", ["amt_credit_sum", "amt_credit_sum_debt"])}, days_credit_update,
       case when outcome is null then 'kept'
            when sk_id_bureau in (select sk_id_bureau from bureau) then 'updated' else 'inserted' end as change_kind
from versions
qualify row_number() over (
    partition by sk_id_bureau
    order by days_credit_update desc, written_at desc nulls last, file_name desc, line_no desc) = 1
"""


def _column_profile(table: str, column: str, data_type: str) -> str:
    is_null = (
        f"{column} in {_NULL_MARKERS}" if data_type == "string" else f"isnan({column})"
    )
    return f"""
    select '{table}' as table_name, '{column}' as column_name, '{data_type}' as data_type, count(*) as n_rows,
           count(*) - count(cell) as n_null, count(distinct cell) as n_distinct
    from (select if({is_null}, null, {column}) as cell from {table})
    """


LOAD_TYPED_TABLES = "union all".join(
    _column_profile(table, field.name, field.dataType.simpleString())
    for table, schema in RAW_TABLES.items()
    for field in schema
)


def _foreign_key_check(child: str, key: str, parent: str) -> str:
    customer_id_expr = (
        "sk_id_curr" if "sk_id_curr" in RAW_TABLES[child].names else "null"
    )
    return f"""
    select '{child}' as child_table, '{key}' as key_column, coalesce(sum(n), 0)::bigint as n_rows, count(*) as n_keys,
           coalesce(sum(n) filter (is_orphan), 0)::bigint as orphan_rows, count(*) filter (is_orphan) as orphan_keys,
           coalesce(max(n), 0) as max_rows_per_key,
           if('{key}' = 'sk_id_prev', count(*) filter (n_customers > 1), null) as multi_customer_keys
    from (select count(*) as n, count(distinct {customer_id_expr}) as n_customers,
                 {key} not in (select {key} from {parent}) as is_orphan
          from {child} group by {key})
    """


_LOAN_TABLES = ("installments_payments", "pos_cash_balance", "credit_card_balance")

KEY_INTEGRITY_REPORT = "union all".join(
    [
        *(
            _foreign_key_check(child, "sk_id_curr", APPLICANTS)
            for child in ("bureau", "previous_application", *_LOAN_TABLES)
        ),
        *(
            _foreign_key_check(child, "sk_id_prev", "previous_application")
            for child in _LOAN_TABLES
        ),
        _foreign_key_check("bureau_balance", "sk_id_bureau", "bureau"),
    ]
)
