"""Test CSV exports, uploads and table writes. All records and malformed files are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from riskframe.functions.csv_lines import join_cells, split_cells
from riskframe.plans.scoring import score_upload_files
from riskframe.sources import csv_records, uploads
from riskframe.sources.exports import read_csv, read_export, write_records
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.local import create_local_table
from riskframe.sources.tables import read_table, write_table
from tests.support import (
    collect_column,
    apply_column_function,
    session_settings,
    make_table,
)

CSV_EDGE_CASES = (
    " a ",
    "007",
    'a,"b"',
    '"',
    '""',
    "\\",
    'x\\"',
    "two\nlines",
    "#",
    " NA",
    "大工",
)


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    values = [*CSV_EDGE_CASES, "x" * 100_000, "", "NA", "None", None]
    rows = [
        {"row_id": i, "occupation": x, "credit_score": x} for i, x in enumerate(values)
    ]
    write_records(make_table(spark, "credit_records", rows), str(tmp_path))
    loaded_df = read_export(spark, str(tmp_path)).orderBy("row_id")
    expected = [*values[:-4], None, None, None, None]
    assert (
        collect_column(loaded_df, "occupation")
        == collect_column(loaded_df, "credit_score")
        == expected
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_export_columns_are_mapped_by_header(spark, tmp_path, multi_line):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\ufeff,Name,Num_Credit_Card,Age,Credit_Score,Band\n7,A. B.,inf,3_,x,Good\n"
    )
    row = read_export(spark, str(export_path), "Band", multi_line).first()
    assert (row.row_id, row.customer_name, row.age, row.credit_score) == (
        7,
        "A. B.",
        "3_",
        "Good",
    )
    assert row.num_credit_card is row.occupation is None


def test_control_characters_do_not_split_records(spark, tmp_path):
    values = ["a\rb", "a\r", "\r\n", '\0"', "\0", "\ufeffa", "\x85\u2028"]
    rows = [
        {"row_id": i, "age": value, "credit_score": "Good"}
        for i, value in enumerate(values)
    ]
    write_records(make_table(spark, "credit_records", rows).coalesce(1), str(tmp_path))
    loaded_df = read_export(spark, str(tmp_path)).select("row_id", "credit_score")
    assert sorted(loaded_df.collect()) == [(i, "Good") for i in range(len(values))]


@pytest.mark.parametrize("first_header", ["Age", ""])
def test_missing_row_ids_are_generated(spark, tmp_path, first_header):
    for i, filename in enumerate(["a.csv", "b.csv"]):
        (tmp_path / filename).write_text(
            f"{first_header},Credit_Score\n{i},Good\n,Good\n"
        )
    assert len(set(collect_column(read_export(spark, str(tmp_path)), "row_id"))) == 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_file_is_read_in_multiple_splits(spark, tmp_path, line_end):
    notes = [*CSV_EDGE_CASES, "\n\n", '"\n",\n""', "no,note\n" * 900]
    rows = [
        (str(i), notes[i % len(notes)] if i < 30 else notes[i % 13]) for i in range(600)
    ]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("no", "note"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_records.read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 15
        assert csv_records.merge_multiline_records(lines_df).count() == 1 + len(rows)
        assert sorted(read_csv(spark, str(tmp_path)).collect()) == sorted(rows)


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    (tmp_path / "export.csv").write_text('no,note\n1,5"\n2,"a\nb"\n3,7"\n4,c\n')
    assert collect_column(read_csv(spark, str(tmp_path)), "note") == [
        '5"',
        "a\nb",
        '7"',
        "c",
    ]


def test_extra_export_columns_are_preserved(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Credit_Score,Branch No.\nGood, 7\n")
    assert read_export(spark, str(tmp_path)).first()["Branch No."] == " 7"


def test_duplicate_headers_use_first_occurrence(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Age,Credit_Score,age,,\n1,Good,2,3,4\n")
    assert collect_column(read_export(spark, str(tmp_path)), "age") == ["1"]


@pytest.mark.parametrize("age", ["1", '"1\n"'])
def test_files_with_mismatched_headers_are_rejected(spark, tmp_path, age):
    (tmp_path / "a.csv").write_text(f"Age,Credit_Score\n{age},Good\n")
    (tmp_path / "b.csv").write_text("Credit_Score,Age\nGood,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path))


def test_missing_export_or_label_column_raises_descriptive_error(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    with pytest.raises(FileNotFoundError, match="export.csv"):
        read_export(spark, str(export_path))
    export_path.write_text("Age,Score\n1,Good\n")
    with pytest.raises(ValueError, match="Columns found: Age, Score"):
        read_export(spark, str(export_path))


def csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


_CELLS_STRATEGY = st.lists(st.text('a,"\\ \u00e9', max_size=5), min_size=1, max_size=5)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(_CELLS_STRATEGY, min_size=30, max_size=60))
def test_csv_line_round_trip_preserves_cells(spark, rows):
    assert apply_column_function(spark, split_cells, map(csv_line, rows)) == rows
    assert (
        apply_column_function(
            spark, lambda x: split_cells(join_cells(x)), rows, "array<string>"
        )
        == rows
    )


def test_split_cells_handles_many_escaped_quotes(spark):
    cells = ['a",' * 200_000, "b"]
    assert apply_column_function(spark, split_cells, [csv_line(cells)]) == [cells]


def read_csv_file(directory):
    (csv_path,) = Path(directory).glob("*.csv")
    return list(csv.reader(csv_path.read_text().splitlines()))


def test_large_upload_is_written_as_ordered_parts_with_one_header(spark, tmp_path):
    lines_df = make_table(
        spark, "upload_lines", [{"upload_id": 1, "line_no": 0, "line_text": "n"}]
    )
    scored_df = spark.range(1, 8).selectExpr(
        "1L AS upload_id",
        "id * 1000000 AS line_no",
        "array(string(id)) AS cells",
        "'Good' AS predicted_class",
        "0.5D AS confidence",
    )
    output_dir = uploads.write_scored_uploads(
        scored_df, uploads.find_headers(lines_df), str(tmp_path), 3
    )
    parts = [
        read_csv_file(f"{output_dir}/upload_id=1/part={part:06d}") for part in range(3)
    ]
    assert ["".join(row[0] for row in part) for part in parts] == ["n123", "456", "7"]


def test_table_overwrite_is_atomic(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path), "ids")
    write_table(original_df.filter("id > 0"), str(tmp_path), "ids")
    with pytest.raises(PySparkException):
        write_table(
            original_df.selectExpr("1 DIV (id - 2) AS id"), str(tmp_path), "ids"
        )
    assert sorted(collect_column(read_table(spark, str(tmp_path), "ids"), "id")) == [
        1,
        2,
    ]


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    assert not table.exists() and table.read().isEmpty()
    for step in range(19):
        upsert_key = step % 7
        delete_key = (3 * step + 1) % 7 if step % 7 != 3 else -1
        table.commit(
            create_local_table(spark, [{"key": upsert_key, "value": step}], schema),
            create_local_table(spark, [{"key": delete_key}], schema),
        )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        if step in (5, 15, 16, 18):
            assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2 + 3


def test_repeated_commit_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.commit(spark.sql("SELECT 1 AS key, 0 AS value"), number=0)
    for _ in range(2):
        table.commit(
            table.read(before=1).withColumn("value", col("value") + 1), number=1
        )
    assert table.read().collect() == [(1, 1)]
