"""The evaluation workflow: its figures and every file that it writes."""

import os

import pytest

import oracle
from reelsift.plans import inference


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evaluation_and_its_files(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    con = oracle.duck(data_dir)
    row = inference.evaluate_predictions(spark, data_dir, str(tmp_path)).first()
    name = row.model_name

    def sql(query):
        return oracle.rows_of_duck(con, query)

    def same(written, query):
        assert oracle.diff(oracle.rows_of_spark(written), sql(query)) == ([], [])

    counts = {(a, p): n for a, p, n in sql(inference.CONFUSION_MATRIX_SQL)}
    assert (row.tn, row.fp, row.fn, row.tp) == tuple(counts[k] for k in ((0, 0), (0, 1), (1, 0), (1, 1)))
    rates = (row.n, row.accuracy, row.precision, row.recall, row.f1)
    assert rates == pytest.approx(sql(inference.BINARY_METRICS_SQL)[0], abs=1e-6)
    assert row.auc == pytest.approx(sql(inference.ROC_AUC_SQL)[0][0], abs=1e-6)
    same(spark.read.parquet(f"{tmp_path}/predictions_{name}"), inference.BATCH_PREDICT_SQL)
    same(spark.read.parquet(f"{tmp_path}/confusion_{name}"), inference.CONFUSION_MATRIX_SQL)
    same(spark.read.parquet(f"{tmp_path}/roc_{name}"), inference.ROC_CURVE_SQL)
    lines = [r.value for r in spark.read.text(f"{tmp_path}/metrics_{name}").collect()]
    assert lines == [line for _, line in sorted(sql(inference.METRICS_REPORT_SQL))]
