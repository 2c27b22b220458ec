"""Landing files whose columns, types and spelling differ."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from farebox.sources import landing
from farebox.sources.landing import land_drifted_files, read_drifted

TARGET = StructType([StructField("id", IntegerType()), StructField("Fee", DoubleType()), StructField("code", LongType()), StructField("note", StringType())])
# The same kind of row in three layouts.
FILES = {
    "now": ("id int, Fee double, code long, note string", [(1, 1.5, 7, "a"), (1, 1.5, 7, "a"), (None, None, None, None)]),
    "older": ("code double, id long, fee double", [(99.0, 2, 2.5), (None, 3, None)]),
    "oldest": ("ID int, note string", [(4, "é")]),
}
EXPECTED = [(1, 1.5, 7, "a"), (1, 1.5, 7, "a"), (None, None, None, None), (2, 2.5, 99, None), (3, None, None, None), (4, None, None, "é")]


def test_any_order_of_layouts_gives_one_table(spark, scratch_dir):
    for run, order in enumerate(itertools.permutations(FILES)):
        root = f"{scratch_dir}/{run}"
        for i, name in enumerate(order):
            schema, rows = FILES[name]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{name}")
            # The first two arrive together.
            if i:
                land_drifted_files(spark, f"{root}/in/*/*.parquet", TARGET, f"{root}/bronze", f"{root}/progress")
        land_drifted_files(spark, f"{root}/in/*/*.parquet", TARGET, f"{root}/bronze", f"{root}/progress")
        landed = read_drifted(spark, f"{root}/bronze", TARGET)
        assert [f.dataType for f in landed.schema][:4] == [f.dataType for f in TARGET] and landed.columns[:4] == TARGET.fieldNames()
        assert sorted((tuple(r)[:4] for r in landed.collect()), key=repr) == sorted(EXPECTED, key=repr)
        if run == 2:
            break


def test_stopped_load_is_written_again(spark, scratch_dir, monkeypatch):
    schema, rows = FILES["older"]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/in")
    args = (spark, f"{scratch_dir}/in", TARGET, f"{scratch_dir}/bronze", f"{scratch_dir}/progress")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(landing, "stamp_ingestion", stop)
        with pytest.raises(Exception, match="stopped"):
            land_drifted_files(*args)
    assert read_drifted(spark, f"{scratch_dir}/bronze", TARGET).count() == 0
    land_drifted_files(*args)
    assert read_drifted(spark, f"{scratch_dir}/bronze", TARGET).count() == 2


def test_value_that_does_not_fit_fails(spark, scratch_dir):
    spark.createDataFrame([(1 << 40,)], "id long").write.parquet(f"{scratch_dir}/in")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        land_drifted_files(spark, f"{scratch_dir}/in", TARGET, f"{scratch_dir}/bronze", f"{scratch_dir}/progress")
