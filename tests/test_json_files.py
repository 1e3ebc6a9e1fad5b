"""Loading newline-delimited JSON files: each once, with fields that appear later and broken lines set aside."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampType

from canopy.sinks.tables import checkpoint_root
from canopy.streaming import json_files

TYPES = StructType().add("id", LongType()).add("at", TimestampType()).add("tags", ArrayType(StringType()))


def write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_new_fields_become_columns_and_broken_lines_are_kept_apart(spark, scratch):
    source, root = f"{scratch}/json-a", f"{scratch}/json-a-table"
    write(source, "one", '{"id": 1, "at": "2025-01-01T00:00:00.5Z", "tags": []}', '{"id":')  # the second line is broken on purpose
    assert json_files.load_json_files(spark, source, root, TYPES).count() == 1
    write(source, "two", '{"id": 2, "extra": {"a": 1}}', '{"id": "not a number"}')
    write(f"{source}/deeper", "three", '{"tags": ["x"]}')
    for _ in range(2):  # a further run changes nothing
        table = json_files.load_json_files(spark, source, root, TYPES, files_at_once=1)
        assert sorted((r["id"] or 0, r["tags"], r["extra"]) for r in table.collect()) == [(0, ["x"], None), (1, [], None), (2, None, '{"a":1}')]
        assert json_files.loaded_files(spark, root).count() == 3
        assert sorted(r["value"] for r in json_files.broken_lines(spark, root).collect()) == ['{"id":', '{"id": "not a number"}']


@pytest.mark.parametrize("stop_at", ["table", "broken_lines", "loads"])
def test_a_stopped_run_loses_and_doubles_nothing(spark, scratch, monkeypatch, stop_at):
    source, root = f"{scratch}/json-{stop_at}", f"{scratch}/json-{stop_at}-table"
    write(source, "one", '{"id": 1}', '{"id": 2}', "nonsense")

    def stopped(df, path, write_table=json_files.write_new_table):
        result = write_table(df, path)
        if f"/{stop_at}/" in path:
            raise RuntimeError("stopped")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(json_files, "write_new_table", stopped)
        with pytest.raises(Exception, match="stopped"):
            json_files.load_json_files(spark, source, root, TYPES)
    assert sorted(r["id"] for r in json_files.load_json_files(spark, source, root, TYPES).collect()) == [1, 2]


def test_a_load_keeps_no_copy_of_the_text(spark, scratch):
    def kept():
        return sorted(str(p) for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("part-*"))

    write(f"{scratch}/json-copy", "one", '{"id": 1}')
    before = kept()
    assert json_files.load_json_files(spark, f"{scratch}/json-copy", f"{scratch}/json-copy-table", TYPES).count() == 1
    assert kept() == before
