"""Helpers for building test tables and comparing results."""

from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadflow.schemas import TABLES
from leadflow.sources.frames import from_records


def write_rows(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder, tables):
    for name in TABLES:
        write_rows(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def create_df(spark, table_name, *rows):
    return from_records(spark, rows, TABLES[table_name])


def add_row_numbers(*rows, column="seq", **defaults):
    """Return the rows with a 1-based row number in ``column`` and ``defaults`` for missing fields."""
    return [
        {column: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, start=1)
    ]


def keyed(df, key, *columns):
    """Collect a DataFrame into a dict mapping each unique key to a column value, or a tuple for multiple columns."""
    rows = df.collect()
    result = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(result) == len(rows)
    return result


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if absent."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def to_row_multiset(table):
    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_matches_sql(result, data_dir, sql, existing_leads_sql="FROM leads"):
    """Assert an Arrow result matches the SQL. If the SQL omits lead IDs, check them against ``existing_leads_sql``."""
    expected = run_sql(data_dir, sql)
    extra_columns = [
        name for name in result.column_names if name not in expected.column_names
    ]
    assert set(extra_columns) <= {"leadid", "reason"}
    assert result.drop_columns(extra_columns).column_names == expected.column_names
    assert to_row_multiset(result.drop_columns(extra_columns)) == to_row_multiset(
        expected
    )
    if "leadid" in extra_columns:
        assert_stable_ids(result, run_sql(data_dir, existing_leads_sql))


def assert_stable_ids(after, before):
    old_ids, new_ids = (
        dict(zip(table["email"].to_pylist(), table["leadid"].to_pylist()))
        for table in (before, after)
    )
    max_old_id = max([0, *old_ids.values()])
    assert len(set(new_ids.values())) == after.num_rows
    assert all(
        leadid == old_ids[email] if email in old_ids else leadid > max_old_id
        for email, leadid in new_ids.items()
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
