import random

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from taktwerk.sources.tables import read_table_parallelized
from tests.compare import assert_same_rows, physical_plan, table_to_rows


@pytest.fixture(scope="module")
def two_megabytes():
    rng = random.Random(0)
    return pa.table({"content": [rng.randbytes(2048) for _ in range(1024)]})


def test_single_small_file_is_repartitioned_without_data_loss(
    spark, tmp_path, two_megabytes
):
    parquet.write_table(two_megabytes, tmp_path / "t.parquet")
    df = read_table_parallelized(spark, tmp_path, "t")
    assert_same_rows(df, table_to_rows(two_megabytes))
    n_partitions = df.select(F.spark_partition_id()).distinct().count()
    assert n_partitions == min(4, spark.sparkContext.defaultParallelism)


def test_parquet_directory_is_not_shuffled(spark, tmp_path, two_megabytes):
    parquet.write_to_dataset(two_megabytes, tmp_path / "t.parquet")
    assert "Exchange" not in physical_plan(
        read_table_parallelized(spark, tmp_path, "t")
    )
