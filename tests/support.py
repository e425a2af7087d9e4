"""Helpers for building small tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.catalog import SCHEMAS
from riskframe.schema import METRICS
from riskframe.sources.local import create_local_table

# These means and ratios can hit a rounding tie at the fifth decimal, which engines break differently.
_ROUNDING_TOLERANT_COLUMNS = (*METRICS, "best_cv_macro_f1")


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_rows(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet part file. Missing columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Missing columns are null."""
    return create_local_table(spark, rows, SCHEMAS[table_name])


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column):
    return [row[0] for row in df.select(column).collect()]


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each of the values."""
    df = create_local_table(
        spark, [{"given": value} for value in values], f"given {data_type}"
    )
    return collect_column(df, function(df.given))


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(result_df), expected.to_pylist())


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row):
        return [str(value) for name, value in row.items() if name not in float_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not _values_match(c, actual_row[c], expected_row[c])
        }
        assert not mismatches, f"in the row {sort_key(expected_row)[:3]}"


def _values_match(column, actual, expected):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    tolerance = 1.001e-4 if column in _ROUNDING_TOLERANT_COLUMNS else 1e-10
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
