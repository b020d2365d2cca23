"""CSV sinks read back exactly what was written."""

import os

import pytest

from reelsift.plans import inference, workflows
from reelsift.session import new_run_dir


def _same_rows(a, b):
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_predictions_sink_round_trip(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    back = workflows.predictions_sink(spark, data)
    written = inference.batch_predict(spark, data, out_dir=new_run_dir(spark, "expected"))
    _same_rows(back, written)
    assert back.count() > 0
