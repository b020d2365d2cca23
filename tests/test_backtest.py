import datetime as dt
import math

from reelsift.plans.backtest import rolling_naive_bayes


def test_each_period_sees_only_earlier_ones(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    rows = [
        (1, "good fine", 1, months[0]), (2, "good", 1, months[0]),           # one class so far
        (3, "bad dull", 0, months[1]),                                       # still one class before it
        (4, "good", 1, months[2]), (5, "never seen", 0, months[2]), (6, "", 1, months[2]), (7, "bad bad good", 0, months[2]),
        (8, "good", 1, months[3]), (9, "bad", 0, None),
    ]
    docs = spark.createDataFrame(rows, "review_id long, review string, sentiment int, month date")
    got = {r.month: r for r in rolling_naive_bayes(docs, "month").collect()}
    assert set(got) == set(months[2:])
    # Before March: good 2, fine 1 (positive); bad 1, dull 1 (negative); 2 documents against 1.
    good = math.log(3 / (3 + 4)) - math.log(1 / (2 + 4))
    bad = math.log(1 / (3 + 4)) - math.log(2 / (2 + 4))
    margins = [math.log(2) + x for x in (good, 0, 0, 2 * bad + good)]
    right = sum((m > 0) == y for m, y in zip(margins, (True, False, True, False)))
    assert tuple(got[months[2]])[1:] == (3, 4, 4, right, right / 4)
    assert tuple(got[months[3]])[1:5] == (7, 1, 6, 1)
