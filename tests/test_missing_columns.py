"""A table without a declared column must fail instead of reading as nulls."""

import os

import pytest

from reelsift.plans import inference
from reelsift.sources import tables


@pytest.mark.parametrize("table, column, job", [
    ("incoming_reviews", "review", inference.batch_predict),
])
def test_missing_column_fails(spark, sf0001, tmp_path, table, column, job):
    for name in os.listdir(sf0001):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    tables.read_table(spark, sf0001, table).drop(column).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(ValueError, match=column):
        job(spark, str(tmp_path))
