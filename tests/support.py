"""Test helpers for building small landing folders and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from queixario.sources.landing import SCHEMAS
from queixario.statements import render_statement

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    return datetime(2026, 1, 1) + timedelta(days=offset)


def get_column_types(table):
    return dict(column.split() for column in SCHEMAS[table].split(", "))


class Landing:
    """A landing folder initialized with empty tables. Each `add` call writes a new Parquet file."""

    def __init__(self, folder):
        self.path = str(folder)
        self.files = 0
        for table in SCHEMAS:
            self.add(table, [])

    def add(self, table, rows):
        schema = pa.schema(
            (name, ARROW_TYPES[data_type])
            for name, data_type in get_column_types(table).items()
        )
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        self.files += 1
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(table_dir / f"part-{self.files}.parquet")


def make_complaint(row_id, name, volume, loaded=0, year=2021, quarter=1, **overrides):
    """Build a raw `bank_complaints` row."""
    return {
        "row_id": row_id,
        "ano": str(year),
        "trimestre": f"{quarter}º",
        "instituicao_financeira": name,
        "quantidade_total_de_reclamacoes": None if volume is None else str(volume),
        "ano_extracao": year,
        "periodo_extracao": quarter,
        "tipo_instituicao": "Bancos e financeiras",
        "data_carga": day(loaded),
        **overrides,
    }


def make_site_file(path, text, received=0):
    return {
        "path": path,
        "content": text.encode("latin-1"),
        "received_at": day(received),
    }


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name):
    return run_sql(data_dir, render_statement(name))


def to_multiset(data):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected):
    actual_rows = to_multiset(actual)
    expected_rows = (
        Counter(expected) if isinstance(expected, list) else to_multiset(expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=str)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=str)[:3]}"
    )
