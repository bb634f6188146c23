"""Bucketed sale store: small batches touch few files and equal a full merge."""

import os

from pyspark.sql import functions as F

from tablewright.plans import property_cleaning as pc
from tablewright.plans import property_load as pl
from tablewright.plans import sale_store
from tablewright.sources.tables import read_table
from tests.conftest import data_dir


def files_of(folder):
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted(map(str, df.collect()))


def test_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    held = read_table(spark, data_dir("sf0.001"), "property_sales")
    store = f"{scratch_dir}/store"
    sale_store.create_store(held, store, buckets=16)
    assert rows(sale_store.stored_clean_sales(spark, store)) == rows(pc.clean_property_sales(held))

    some = held.where("parcelid <> '093 13 0 001.00'").orderBy("uniqueid").limit(3).cache()
    moved = some.limit(1).withColumn("parcelid", F.lit("a new parcel"))
    changed = some.offset(1).limit(1).withColumn("saleprice", F.lit(1))
    new = some.offset(2).limit(1).withColumn("uniqueid", F.lit(-5).cast("bigint"))
    batch = moved.unionByName(changed).unionByName(new)
    before = {t: files_of(f"{store}/{t}") for t in ("records", "clean", "ids")}
    touched = sale_store.merge_into_store(spark, store, batch)
    assert 0 < len(touched) <= 4
    for table, files in before.items():
        gone = files - files_of(f"{store}/{table}")
        buckets = {f.split("bucket=")[1].split("/")[0] for f in gone}
        assert gone and len(buckets) <= 4
        assert table == "ids" or buckets == set(map(str, touched))

    full = pl.merge_records(held, batch)
    assert rows(sale_store.stored_records(spark, store)) == rows(full.select(*pc.RAW_COLUMNS))
    clean = rows(sale_store.stored_clean_sales(spark, store))
    assert clean == rows(pc.clean_property_sales(full))
    assert sale_store.merge_into_store(spark, store, batch)
    assert rows(sale_store.stored_clean_sales(spark, store)) == clean


def test_bucket_that_loses_its_last_record(spark, scratch_dir):
    held = read_table(spark, data_dir("sf0.001"), "property_sales").limit(1).cache()
    sale_store.create_store(held, scratch_dir, buckets=8)
    moved = held.withColumn("parcelid", F.lit("elsewhere"))
    assert len(sale_store.merge_into_store(spark, scratch_dir, moved)) == 2
    assert [r.parcelid for r in sale_store.stored_records(spark, scratch_dir).collect()] == ["elsewhere"]
    assert sale_store.merge_into_store(spark, scratch_dir, held.limit(0)) == []
