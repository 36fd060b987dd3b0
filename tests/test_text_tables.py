"""Headed text files of configuration and of run folders. All contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from gridjobs.plans.core import ImpactBatch
from gridjobs.sources.tables import config_cells, load_config, load_text_config
from gridjobs.sources.text_tables import read_text_table, write_text_table


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def _read(spark, text: str, columns: str):
    root = tempfile.mkdtemp(prefix="text-")
    _write(f"{root}/a.csv", text)
    schema = spark.createDataFrame([], columns).schema
    return [tuple(r)[:-1] for r in read_text_table(spark, [f"{root}/a.csv"], schema).collect()]


def test_columns_are_found_by_name(spark):
    text = 'more,size,name\r\nx,1.5,"a, ""b"""\r\n,,""\r\ny,NaN,é\r\n'
    rows = _read(spark, text, "name string, size double")
    assert rows[:2] == [('a, "b"', 1.5), ("", None)] and rows[2][0] == "é" and rows[2][1] != rows[2][1]


def test_cells_survive_a_round_trip(spark):
    texts = [None, "", " lead", "end ", "two\nlines", "two\r\nlines", 'a "quoted", word', "back\\slash", "ß 東京", "|", "\t"]
    rows = [(t, float(i), bool(i % 2), ["a", "b"] if i else [], dt.datetime(2026, 1, 2, 3, 4, 5, 123_400 + i)) for i, t in enumerate(texts)]
    rows.append((None, None, None, None, None))
    table = spark.createDataFrame(rows, "t string, d double, b boolean, l array<string>, at timestamp")
    path = tempfile.mkdtemp(prefix="text-") + "/table"
    write_text_table(table, path)
    back = read_text_table(spark, [path], table.schema).drop("_file")
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("text, columns, parts", [
    ("name,siz\na,1\n", "name string, size double", ["a.csv", "no column size"]),
    ("name,size\na,1\nb,two\n", "name string, size double", ["a.csv", "column size", "'two'"]),
    ("name,flag\na,perhaps\n", "name string, flag boolean", ["a.csv", "column flag", "'perhaps'"]),
    ("name,size\na,1,7\n", "name string, size double", ["a.csv", "more cells than the header"]),
])
def test_faults_name_file_and_column(spark, text, columns, parts):
    with pytest.raises(Exception) as fault:
        _read(spark, text, columns)
    assert all(part in str(fault.value) for part in parts)


def test_impacts_from_a_text_configuration(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    given = load_config(spark, folder)
    root = tempfile.mkdtemp(prefix="config-")
    for name in given.__dataclass_fields__:
        table = getattr(given, name)
        write_text_table(table.select(*reversed(table.columns)), f"{root}/{name}.csv")
    config = load_text_config(spark, root)
    assert sorted(config_cells(config).collect()) == sorted(config_cells(given).collect())
    want = {tuple(r)[:-1]: r.value for r in ImpactBatch(spark, folder).annual_impacts().collect()}
    got = {tuple(r)[:-1]: r.value for r in ImpactBatch(spark, folder, config=config).annual_impacts().collect()}
    assert got == pytest.approx(want)


def test_configuration_cells_of_the_wrong_type_stop_the_load(spark, data_dir):
    given = load_config(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="config-")
    for name in given.__dataclass_fields__:
        if name != "tech_specs":
            write_text_table(getattr(given, name), f"{root}/{name}.csv")
    _write(f"{root}/tech_specs.csv", "tech,model_name,project_size,construction_vars,operation_vars\ngas,m,large,cap_cost,om_cost\n")
    with pytest.raises(Exception, match="tech_specs.csv: column project_size takes double, not 'large'"):
        load_text_config(spark, root)
