"""Tests for reading and writing tables. All file contents, including malformed lines, are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from answercast.columns import (
    ELAPSED,
    EXPLAINED,
    QUESTION_FEATURES,
    LABEL_LIST,
    MissingColumnsError,
)
from answercast.operators import uploads
from answercast.plans import ingest, items
from answercast.sources import schemas, scratch
from answercast.sources.inputs import Inputs, InputPaths
from answercast.sources.outputs import Outputs
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table


def write_csv_file(directory, text):
    path = directory / "input.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("name", ["log", "feed", "user_state"])
def test_csv_round_trip(spark, odd_data, tmp_path, name):
    original_df = getattr(Inputs(spark, odd_data), name)()
    export_path = Outputs(spark, tmp_path).csv("export", lambda: original_df)
    assert_same_rows(
        getattr(Inputs(spark, InputPaths(**{name: export_path})), name)(), original_df
    )


def test_question_features_load_from_parquet_and_csv(spark, odd_data, tmp_path):
    saved_df = items.item_features(spark, odd_data, tmp_path)
    for path in str(tmp_path / "item_features"), Outputs(spark, tmp_path).csv(
        "export", lambda: saved_df
    ):
        loaded_df = Inputs(spark, InputPaths(item_features=path)).item_features()
        assert_same_rows(
            loaded_df, saved_df.select("content_id", *QUESTION_FEATURES), tolerance=0
        )


def test_catalogue_columns_are_read_by_name(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        'tags,extra,part,question_id\n 01  É ,x,3,1\n"",x,,2\n"a,""b""\nc",x,1,9000000000\n',
    )
    catalogue_df = ingest.ingest_catalogue(spark, InputPaths(catalogue=path))
    assert collect_sorted_rows(catalogue_df) == [
        (1, 3, " 01  É "),
        (2, None, None),
        (9_000_000_000, 1, 'a,"b"\nc'),
    ]


def test_log_columns_are_read_by_position(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "a,b,c,d,e,f,g,h,i,j\n1,2,3,4,0,5,2,1,nan,True\n2,2,3,4,0,5,2,0,7.5,\n",
    )
    log_df = ingest.ingest_log(spark, InputPaths(log=path))
    assert collect_sorted_rows(log_df, "row_id", ELAPSED, EXPLAINED) == [
        (1, None, 1.0),
        (2, 7.5, None),
    ]


@pytest.mark.parametrize("line", ["1,2,3,4,0,5,2,1,,maybe", "1,x,3,4,0,5,2,1,,True"])
def test_invalid_value_in_trusted_export_raises(spark, tmp_path, line):
    log_df = ingest.ingest_log(
        spark, InputPaths(log=write_csv_file(tmp_path, f"header\n{line}\n"))
    )
    with pytest.raises(Exception, match="maybe|FAILED_READ_FILE"):
        log_df.collect()


def test_feed_columns_are_cast_to_expected_types(spark, tmp_path):
    lines = [
        ",".join(schemas.FEED_SCHEMA.names),
        '1,1,,7,4,0,,,False,"[1, -1]"',
        '2,1,5,7,4,1,3,2.5,,"[1, "',
    ]
    feed_df = ingest.ingest_scoring_events(
        spark, InputPaths(feed=write_csv_file(tmp_path, "\n".join(lines)))
    )
    typed_rows = collect_sorted_rows(
        feed_df, "row_id", "timestamp_ms", EXPLAINED, LABEL_LIST
    )
    assert typed_rows == [(1, None, 0.0, [1, -1]), (2, 5, None, None)]


def test_error_lists_missing_input_columns(spark, odd_data, tmp_path):
    with pytest.raises(MissingColumnsError, match="part_num, tags"):
        ingest.ingest_catalogue(
            spark,
            InputPaths(catalogue=write_csv_file(tmp_path, "question_id,other\n1,2\n")),
        )
    for name, dropped_columns in ("log", ["user_id", ELAPSED]), (
        "user_state",
        ["correct", "correct_baseline"],
    ):
        getattr(Inputs(spark, odd_data), name)().drop(*dropped_columns).write.parquet(
            str(tmp_path / name)
        )
        with pytest.raises(MissingColumnsError, match=", ".join(dropped_columns)):
            getattr(Inputs(spark, InputPaths(**{name: str(tmp_path / name)})), name)()


def test_uploaded_lines_are_validated_and_classified(spark):
    cases = [
        ("1,2,3,4,0,5,2,1,9.5,true", "header"),
        (" 1 , 2 ,3,4,0,5,2,1, NaN ,TRUE\r", "good"),
        ("1,2,3,4,1,5,-1,-1,,", "good"),
        ("", "wrong_field_count"),
        ("1,2,3,4,0,5,2,1,,," + "x," * 5000, "wrong_field_count"),
        ("1,2,3,4,0,5,2,1,,true\r\r", "bad_value"),
        ("1,2,3,4,0,5,2,-1,,", "bad_value"),
        ("1,2,,4,0,5,2,1,,", "bad_value"),
        ("1,2,3,4,0,5,2147483648,1,,", "bad_value"),
        ("1,2,3,4,0,5,2,1,12 s,", "bad_value"),
    ]
    uploads_df = table(
        spark,
        schemas.UPLOADS_SCHEMA,
        [(index, "f", index, text) for index, (text, _) in enumerate(cases, 1)],
    )
    parsed_df = uploads.parse_and_materialize(uploads_df)
    assert [
        verdict for _, verdict in collect_sorted_rows(parsed_df, "line_no", "verdict")
    ] == [verdict for _, verdict in cases]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            uploads.rejected(parsed_df), "line_no", "line_text", "reason"
        )
    ] == cases[3:]


def test_output_is_written_atomically_and_never_overwritten(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    with pytest.raises(Exception, match="stop"):
        outputs.table(
            "numbers",
            lambda: spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "stop").isNull()
            ),
        )
    assert not (tmp_path / "numbers").exists()
    assert outputs.table("numbers", lambda: spark.range(3)).count() == 3
    assert outputs.table("numbers", lambda: pytest.fail("built twice")).count() == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_DIR_OPTION)
        )
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_OPTION):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
