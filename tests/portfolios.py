"""Small test datasets. All applicants, loans and malformed CSV lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FractionalType, StringType, StructField, TimestampType

from riskframe.sources.schemas import TABLES

START = datetime(2018, 1, 1, tzinfo=UTC)
HOT_CUSTOMER = 7

EDGE_CASE_NUMBERS = (None, None, nan, inf, -inf, 0.0, -0.0, -250.5)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "nan",
    "NA",
    "null",
    "XNA",
    "a",
    "A ",
    "é",
    "é",
    "Ａ",
    "😀",
    'say "hi", go',
    "1.5",
)
EDGE_CASE_FREE_TEXTS = (
    "Trade",
    "line\nbreak",
    "back\\slash",
    "it's ${here}",
    "x" * 3000,
)
EDGE_CASE_SCORES = (None, nan, -1.0, 1.5, inf, 0.0, 1.0, 0.5, 1 / 99, 0.1, 0.7)
EDGE_CASE_CSV_FIELDS = (
    "",
    "NA",
    " 1",
    "1 ",
    "+3",
    "1.",
    ".5",
    "1e3",
    "1e99",
    "inf",
    "1f",
    "0x1",
    "9" * 20,
    '"7"',
    '"NA"',
    '"a',
)

Rows = Mapping[str, Sequence[dict]]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to Parquet using the table's schema. Omitted columns default to null (0 or START if non-nullable)."""
    defaults = {
        field.name: START if isinstance(field.dataType, TimestampType) else 0
        for field in TABLES[table_name]
    }
    defaults = {
        column: value
        for column, value in defaults.items()
        if not TABLES[table_name][column].nullable
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [defaults | row for row in rows], to_arrow_schema(TABLES[table_name])
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Rows) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def empty_tables() -> Rows:
    return dict.fromkeys(TABLES, ())


def csv_line(values: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_feed_file_rows(
    feed: str, file_name: str, lines: Sequence[str], hour: int = 0
) -> list[dict]:
    file_metadata = {
        "file_name": file_name,
        "feed_name": feed,
        "written_at": START + timedelta(hours=hour),
    }
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


class _RowGenerator:
    """Generate random rows in which about 20% of the values are edge cases."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def maybe(self, edge_cases: Sequence, default):
        return self.random.choice(edge_cases) if self.random.random() < 0.2 else default

    def cell(self, field: StructField):
        if isinstance(field.dataType, StringType):
            return self.maybe(
                EDGE_CASE_STRINGS,
                self.random.choice(("Approved", "Closed", "Closed", "1", "5")),
            )
        if isinstance(field.dataType, FractionalType):
            scale = -900 if field.name.startswith("days") else 1000
            return self.maybe(
                EDGE_CASE_NUMBERS, self.random.randrange(4000) * scale / 4000
            )
        return (
            -self.random.randrange(1100)
            if field.name.startswith("days")
            else self.random.randrange(4)
        )

    def rows(self, table_name: str, count: int, **columns) -> list[dict]:
        """Generate ``count`` rows. ``columns`` overrides individual columns with functions of the row index."""
        return [
            {
                f.name: columns[f.name](i) if f.name in columns else self.cell(f)
                for f in TABLES[table_name]
            }
            for i in range(count)
        ]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def customer(self, _: int) -> int:
        return (
            HOT_CUSTOMER
            if self.random.random() < 1 / 3
            else self.random.randrange(-10, 1100)
        )

    def holder(self, row_index: int) -> int:
        """Return the customer ID for loan ``row_index % 900``, usually the same across that loan's rows."""
        return self.maybe([self.customer(row_index)], row_index % 900)

    def scores(self, applicants: Sequence[dict]) -> list[dict]:
        models = {
            "L1_fine": lambda target: self.random.betavariate(1 + target, 3),
            "L1_tied": lambda target: self.random.choice(
                (0.1, 0.1, 0.1, 0.2 + target / 2)
            ),
            "L2_coarse": lambda target: self.random.randrange(11) / 10,
            "L2_bunched": lambda target: 0.3 + self.random.randrange(50) * 1e-12,
            "L3_final": lambda target: self.random.betavariate(1 + target, 4),
        }
        scores = [
            (row, model, self.maybe(EDGE_CASE_SCORES, score_fn(row.get("target", 0))))
            for model, score_fn in models.items()
            for row in [*applicants[3:], {"sk_id_curr": 99_999}]
        ]
        scores += [(row, "constant", 0.25) for row in applicants[:40]]
        scores += [
            (row, "l2_one class", self.random.random())
            for row in applicants[:30]
            if not row.get("target")
        ]
        scores += [
            (applicants[0], "L4_single", 0.5),
            (applicants[0], "L4_failed", None),
        ]
        return [
            {"sk_id_curr": row["sk_id_curr"], "model_name": model, "score": score}
            for row, model, score in scores
        ]

    def delivery(
        self, feed: str, table_name: str, file_index: int, **columns
    ) -> list[dict]:
        header = csv_line(TABLES[table_name].names)
        lines = [header]
        for row in self.rows(table_name, 60, **columns):
            fields = [
                "" if value in (None, nan, inf, -inf) else csv_line([value])
                for value in row.values()
            ]
            if self.random.random() < 0.5:
                fields[self.random.randrange(len(fields))] = self.random.choice(
                    EDGE_CASE_CSV_FIELDS
                )
            line = ",".join(fields)
            lines.append(
                self.maybe(("", header, line + ",", line[: len(line) // 2]), line)
            )
        return make_feed_file_rows(
            feed, f"{feed}-{file_index}.csv", lines, file_index // 2
        )


@cache
def awkward_rows(seed: int = 1) -> Rows:
    """Generate all tables with nulls, infinities, ties, duplicates, orphans, unusual text and a hot customer key."""
    generator = _RowGenerator(seed)
    randrange = generator.random.randrange
    common = {
        "flag_mobil": lambda _: 1,
        "flag_own_car": lambda _: generator.random.choice("YN"),
        "flag_own_realty": lambda _: "Y",
        "totalarea_mode": lambda _: generator.maybe(EDGE_CASE_NUMBERS[:4], 0.1),
        "region_population_relative": lambda _: generator.maybe(
            EDGE_CASE_NUMBERS, randrange(3) / 8
        ),
        "organization_type": lambda i: generator.maybe(
            EDGE_CASE_FREE_TEXTS, f"firm {i % 300}"
        ),
        "livingarea_avg": lambda i: i % 50,
        "livingarea_medi": lambda i: 1e6 - i % 50 if i % 99 else None,
    }
    train_only = {
        "target": lambda _: int(randrange(4) == 0),
        "own_car_age": lambda _: nan,
        "housetype_mode": lambda _: None,
    }
    test_only = {
        "years_build_avg": lambda _: None,
        "wallsmaterial_mode": lambda _: None,
    }
    train = generator.rows(
        "application_train", 900, sk_id_curr=lambda i: i - 5, **common, **train_only
    )
    test = generator.rows(
        "application_test", 121, sk_id_curr=lambda i: i + 890, **common, **test_only
    )
    loan_keys = {"sk_id_prev": lambda i: i % 900, "sk_id_curr": generator.holder}
    events = generator.rows(
        "score_log",
        500,
        event_id=lambda i: i,
        sk_id_curr=generator.customer,
        model_name=lambda _: generator.random.choice(
            ("L3_final", "L1_tied", "constant", "untrained")
        ),
        score=lambda _: generator.maybe(EDGE_CASE_SCORES, generator.random.random()),
        scored_at=lambda _: START + timedelta(hours=randrange(-2, 70)),
        logged_at=lambda _: START + timedelta(days=5),
    )
    bureau_columns = {
        "sk_id_bureau": lambda _: randrange(380, 420),
        "days_credit_update": lambda _: -randrange(3),
    }
    lines = [
        line
        for file_index in range(3)
        for line in (
            *generator.delivery("application", "application_test", file_index),
            *generator.delivery("bureau", "bureau", file_index, **bureau_columns),
            *generator.delivery("payments", "installments_payments", file_index)[
                file_index // 2 :
            ],
        )
    ]
    prev_applications = generator.rows(
        "previous_application",
        850,
        sk_id_prev=lambda i: i,
        sk_id_curr=generator.customer,
    )
    return {
        "application_train": train,
        "application_test": test,
        "bureau": generator.rows(
            "bureau",
            400,
            **bureau_columns | {"sk_id_bureau": lambda i: i},
            sk_id_curr=generator.customer,
        ),
        "bureau_balance": generator.repeated(
            generator.rows(
                "bureau_balance", 900, sk_id_bureau=lambda _: randrange(200, 450)
            )
        ),
        "previous_application": prev_applications,
        "installments_payments": generator.repeated(
            generator.rows("installments_payments", 2000, **loan_keys)
        ),
        "pos_cash_balance": generator.repeated(
            generator.rows("pos_cash_balance", 1000, **loan_keys)
        ),
        "credit_card_balance": generator.repeated(
            generator.rows("credit_card_balance", 300, **loan_keys)
        ),
        "train_scores": generator.scores(train),
        "test_scores": generator.scores(test),
        "score_log": generator.repeated(events),
        "csv_lines": generator.repeated(lines),
    }


def sparse_rows() -> Rows:
    """Return one mostly null row per table, for a single defaulted customer."""
    scores = [{"model_name": "L3_final", "score": 1.0}]
    return dict.fromkeys(TABLES, [{}]) | {
        "application_train": [{"target": 1, "amt_credit": 5.0, "code_gender": "F"}],
        "installments_payments": [
            {"days_instalment": 365000.0, "amt_instalment": 0.0, "amt_payment": 1.0}
        ],
        "train_scores": scores,
        "test_scores": scores,
        "score_log": scores,
        "csv_lines": make_feed_file_rows(
            "payments", "only-a-header.csv", ["sk_id_prev"]
        ),
    }
