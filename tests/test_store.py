from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from glasshouse.scratch import (
    materialize,
    materialize_all,
    get_shared_folder,
    short_lived,
)
from glasshouse.sinks.files import (
    to_escaped_line,
    export_csv,
    export_json,
    export_lines,
    export_with_dynamic_columns,
)
from glasshouse.sinks.merge import merge_latest
from tests.support import read_exported_csv, read_exported_files, values

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_table_can_be_overwritten_from_its_own_rows(spark, store):
    original_df = store.publish("numbers", spark.range(3))
    store.publish("numbers", original_df.selectExpr("id * 10 AS id"))
    assert values(store.read("numbers"), "id") == [0, 10, 20]
    assert values(original_df, "id") == [0, 1, 2]


def test_failed_write_preserves_previous_table_version(spark, store):
    store.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 90, id, raise_error('stopped')) AS id"
            ),
        )
    assert values(store.read("numbers"), "id") == [0, 1]
    assert values(store.publish("numbers", spark.range(5, 6)), "id") == [5]


def test_unpublished_table_is_not_visible(spark, store):
    spark.range(3).write.parquet(f"{store.root}/numbers/edition=1")
    assert not store.exists("numbers")
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = spark.range(0).selectExpr("'007' AS code", "id")
    assert (
        store.publish("codes", empty_df, partition_by=["code"]).dtypes
        == empty_df.dtypes
    )


def test_single_date_is_overwritten_even_with_empty_input(spark, store):
    def make_df(*rows):
        return spark.createDataFrame(rows, "run_date date, value int")

    store.publish_date("daily", make_df((MONDAY, 1), (TUESDAY, 2)), None)
    store.publish_date("daily", make_df((MONDAY, 9), (TUESDAY, 3)), TUESDAY)
    assert values(store.read("daily")) == [(MONDAY, 1), (TUESDAY, 3)]
    store.publish_date("daily", make_df(), TUESDAY)
    assert values(store.read("daily")) == [(MONDAY, 1)]


def test_append_is_idempotent_for_replayed_batch(spark, store):
    for batch_id in (0, 1, 1):
        appended_df = store.append("log", spark.range(batch_id, batch_id + 1), batch_id)
    assert values(appended_df, "id") == [1]
    assert values(store.read("log"), "id") == [0, 1]
    with pytest.raises(ValueError, match="lost its checkpoint"):
        store.append("log", spark.range(1), 0)


def test_upserts_write_deltas_and_compact_periodically(spark, store, monkeypatch):
    monkeypatch.setattr("glasshouse.sinks.store.MAX_UPSERT_EDITIONS", 3)
    version_counts = []
    for step in range(5):
        store.upsert(
            "state", spark.range(step, step + 2).withColumn("step", F.lit(step)), ["id"]
        )
        version_counts.append(len(store.folders("state")))
    assert version_counts == [1, 2, 3, 1, 2]
    assert values(store.read("state")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_merge_keeps_latest_version_regardless_of_arrival_order(spark, store):
    for batch in (
        [("a", 2), ("b", 1)],
        [("a", 1), ("b", 3), ("b", 2)],
        [("a", 2), ("b", 1)],
    ):
        merged_df = merge_latest(
            store,
            "latest",
            spark.createDataFrame(batch, "key string, version int"),
            ["key"],
            ["version"],
        )
    assert values(merged_df) == [("a", 2), ("b", 3)]
    assert spark.read.parquet(store.folders("latest")[-1]).isEmpty()


def test_csv_round_trip_preserves_values(spark, store):
    cells = [" padded ", 'a "quote"', "semi;colon", "two\nlines", "back\\slash", ""]
    df = spark.createDataFrame(enumerate(cells), "id int, cell string").coalesce(1)
    export_csv(store, "cells", df)
    assert [row["cell"] for row in read_exported_csv(store, "cells")] == cells
    fields_df = df.selectExpr(
        "id", "map_entries(map('cell', cell, 'a;' || id % 2, 'x')) AS fields"
    )
    export_with_dynamic_columns(
        store, "cells", fields_df, "fields", ";", max_rows_per_file=4
    )
    assert [row["cell"] for row in read_exported_csv(store, "cells", ";")] == cells
    assert read_exported_csv(store, "cells", ";")[5] == {
        "id": "5",
        "a;0": "",
        "a;1": "x",
        "cell": "",
    }
    assert len(read_exported_files(store, "cells")) == 2


@pytest.mark.parametrize(
    ("export", "file_format"),
    [(export_csv, "csv"), (export_json, "json"), (export_lines, "text")],
)
def test_readers_see_only_latest_export_and_previous_exports_are_archived(
    spark, store, export, file_format
):
    def read_export(path):
        return values(spark.read.load(f"{store.root}/{path}", file_format, header=True))

    for run in "abc":
        export(store, "exports/list", spark.range(2).select(F.lit(run).alias("line")))
    with pytest.raises(Exception, match="stopped"):
        export(
            store,
            "exports/list",
            spark.range(9).selectExpr(
                "if(id < 8, 'd', raise_error('stopped')) AS line"
            ),
        )
    assert read_export("exports/list") == [("c",), ("c",)]
    assert read_export("superseded/exports/list/2") == [("b",), ("b",)]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_export_lines_writes_one_file_per_output_partition(
    spark, store, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr("glasshouse.filesystem.Location.mounted_path", None)
    rows = [
        (name, f"é {number}")
        for name in ("plain", "../a=b: 50%", None)
        for number in range(20)
    ]
    lines_df = spark.createDataFrame(rows, "name string, line string").repartition(6)
    output_dir = export_lines(store, "exports/my lists", lines_df, ["name"])
    assert len(read_exported_files(store, "exports/my lists")) == 3
    assert values(spark.read.text(output_dir), "name", "value") == values(lines_df)
    assert [child.name for child in Path(output_dir).glob("_*")] == ["_SUCCESS"]


def test_export_lines_writes_large_files_unsplit_and_sorted(spark, store):
    lines_df = spark.range(30_000).selectExpr(
        "id % 2 AS parity", "-id AS place", "nullif(string(id), '2') AS line"
    )
    export_lines(store, "lists", lines_df, ["parity"], "place")
    even_text, odd_text = (
        "".join(f"{number}\n" for number in range(max_id, -1, -2))
        for max_id in (29_998, 29_999)
    )
    assert read_exported_files(store, "lists") == [
        even_text.replace("\n2\n", "\n\n"),
        odd_text,
    ]
    export_lines(store, "lists", lines_df.filter("place > 0"), ["parity"], "place")
    assert read_exported_files(store, "lists") == []


def test_exported_lines_are_escaped_and_never_quoted(spark):
    df = spark.createDataFrame(
        [('a;"b"\\\r\n', None, 7), (" plain ", "", -1)], "a string, b string, c int"
    )
    assert values(df.select(to_escaped_line(df.columns).alias("line")), "line") == [
        " plain ;;-1",
        'a\\;\\"b\\"\\\\\\\r\\\n;;7',
    ]


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file


def test_short_lived_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived() as keep:
        temp_dfs = materialize_all(outer_df, outer_df)
        temp_files = [file for df in temp_dfs for file in df.inputFiles()]
        result_df = keep(temp_dfs[0])
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert outer_df.count() == result_df.count() == 1


def make_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_dir(master))


def test_local_session_falls_back_to_single_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_dir("local[2]")
    assert Path(get_shared_folder(session)).parent == tmp_path
    assert get_shared_folder(session) == get_shared_folder(session)
