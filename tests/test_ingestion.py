"""Tests for typed CSV reads and schema validation, plus a helper for incremental loads."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from riskframe.sources.tables import read_table
from tests import portfolios


def read_balances_from_csv(spark, data_dir, csv_text):
    (data_dir / "Bureau_Balance.csv").write_text(csv_text)
    return read_table(spark, str(data_dir), "bureau_balance")


def test_csv_matches_columns_by_name_and_infers_undeclared_types(spark, tmp_path):
    csv_text = (
        "STATUS,SK_ID_BUREAU,MONTHS_BALANCE,Rate p.a,NOTE\nNA,5,-1,1.5,x\nXNA,6,0,,7\n"
    )

    df = read_balances_from_csv(spark, tmp_path, csv_text)

    assert df.columns == [
        "status",
        "sk_id_bureau",
        "months_balance",
        "rate_p_a",
        "note",
    ]
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "smallint",
        "float",
        "string",
    ]
    assert list(map(tuple, df.collect())) == [
        (None, 5, -1, 1.5, "x"),
        ("XNA", 6, 0, None, "7"),
    ]


@pytest.mark.parametrize("month", ["", "soon", "1.5", "70000"])
def test_missing_or_malformed_integer_raises_with_column_name(spark, tmp_path, month):
    df = read_balances_from_csv(
        spark, tmp_path, f"sk_id_bureau,months_balance,status\n5,{month},C\n"
    )

    with pytest.raises(
        PySparkException, match="months_balance needs a value of type smallint"
    ):
        df.collect()


def test_missing_table_or_key_column_raises_with_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau_balance.csv"):
        read_table(spark, str(tmp_path), "bureau_balance")
    with pytest.raises(ValueError, match="months_balance"):
        read_balances_from_csv(spark, tmp_path, "sk_id_bureau,status\n5,C\n")


def test_missing_parquet_column_raises_with_name(spark, tmp_path):
    pd.DataFrame({"sk_id_bureau": [5], "months_balance": [-1]}).to_parquet(
        tmp_path / "bureau_balance.parquet"
    )

    with pytest.raises(ValueError, match="lacks the column.*status"):
        read_table(spark, str(tmp_path), "bureau_balance")


def test_csv_preserves_newline_in_quoted_field(spark, tmp_path):
    df = read_balances_from_csv(
        spark, tmp_path, 'sk_id_bureau,months_balance,status\n5,-1,"a\n7,-2,b"\n'
    )

    assert df.collect() == [(5, -1, "a\n7,-2,b")]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record", ["5,-1,C,more", "5,-1", '5,-1,"C\n6,-1,C', '5,-1,"a\nb",more']
)
def test_wrong_field_count_or_unclosed_quote_raises(spark, tmp_path, record):
    csv_text = f"sk_id_bureau,months_balance,status\n{record}\n"

    with pytest.raises(
        Exception, match="other than 3 fields|leaves a quote open|MALFORMED"
    ):
        read_balances_from_csv(spark, tmp_path, csv_text).select(
            "sk_id_bureau"
        ).collect()


def test_read_table_preserves_session_config(spark, tiny):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll

    read_table(session, tiny, "application_train").count()

    assert session.conf.getAll == original_conf


def run_incremental_loads(spark, job, base_dir):
    """Run a job on the newer half of the CSV lines, then twice on the older half, and return the final result."""
    tables = portfolios.awkward_rows()
    lines = sorted(
        tables["csv_lines"], key=lambda line: (line["written_at"], line["line_no"])
    )
    newer_batch = lines[len(lines) // 2 :]
    older_batch = lines[: len(lines) // 2]
    for day, batch in enumerate((newer_batch, older_batch, older_batch)):
        data_dir = portfolios.write_tables(
            base_dir / f"day{day}", {"bureau": tables["bureau"], "csv_lines": batch}
        )
        result = job(spark, data_dir, str(base_dir / "output"))
    return result
