"""CSV upload parsing and the run/model registry reports."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql

from tidemark.plans import registry_reports


def _uploads(spark, lines, name="new_data_00001.csv", file_id=1):
    rows = [(file_id, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


@pytest.mark.parametrize(
    "name",
    ["latest_model_version", "best_run_by_metric", "run_metric_latest", "run_params_wide", "registry_orphans", "model_lineage"],
)
def test_registry_reports_match_sql(spark, sf001, name):
    df = getattr(registry_reports, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(registry_reports, name.upper() + "_SQL"))


def test_number_lists_parse_in_written_order(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("[0.5, 0.01 ,0.1]",), ("[ ]",), ("[1, x]",), ("0.1",), (None,)], "t string")
    got = [r.g for r in df.select(registry_reports._number_list(F.col("t"), "double").alias("g")).collect()]
    assert got == [[0.5, 0.01, 0.1], [], None, None, None]


def _write_file(spark, text):
    from tidemark.session import checkpoint_root
    import uuid

    path = f"{checkpoint_root(spark)}/test-csv-{uuid.uuid4().hex}.csv".removeprefix("file:")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# A small made-up file: a name with a quoted comma and doubled quotes, an NA token and an empty field.
SMALL_CSV = 'id,name,x,y\n1,"Doe, Ms. A (""B"")",1,NA\n2,"Roe, ""C, D"" E",2.5,3\n3,z,,4\n'


def test_csv_file_keeps_doubled_quotes_inside_one_field(spark):
    from tidemark.sources.csv_files import read_csv

    rows = read_csv(spark, _write_file(spark, SMALL_CSV)).orderBy("id").collect()
    assert [r.x for r in rows] == [1.0, 2.5, None]
    assert rows[1].name == 'Roe, "C, D" E'
    assert rows[0].name == 'Doe, Ms. A ("B")'


def test_csv_file_numeric_columns_treat_tokens_as_missing(spark):
    from tidemark.sources.csv_files import read_csv_numeric

    rows = read_csv_numeric(spark, _write_file(spark, SMALL_CSV), ["id", "y"]).orderBy("id").collect()
    assert [r.y for r in rows] == [None, 3.0, 4.0]


def test_csv_file_with_schema_skips_inference(spark):
    from tidemark.sources.csv_files import read_csv

    df = read_csv(spark, _write_file(spark, SMALL_CSV), "id long, name string, x double, y string")
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "x": "double", "y": "string"}
    assert df.count() == 3
