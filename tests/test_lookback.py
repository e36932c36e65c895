import pytest
from ebbtide.operators.reshaping import unpivot_by_window
from tests.support import assert_rows, table


@pytest.fixture
def sample(spark):
    return table(
        spark,
        "sample",
        ("a", 1, "09-30", 5, 1),
        ("idle", 0, "09-30", 6, 2),
        ("unknown", 0, "09-30"),
    )


@pytest.fixture
def quests(spark):
    daily_counts = {
        "10-01": 99,
        "09-30": 2,
        "09-29": None,
        "09-28": 4,
        "09-27": 10,
        "08-31": 6,
        "08-30": 99,
    }
    return table(
        spark,
        "log_dt date, user_id string, quests int",
        *[(dt, "a", n) for dt, n in daily_counts.items()]
    )


def test_unpivot_by_window(spark):
    wide_df = table(
        spark,
        "user_id string, level int, kd_1 double, kd_2 double, age int",
        ("a", 5, 0.5, None, 20),
    )
    assert unpivot_by_window(wide_df).columns == [
        "user_id",
        "window_no",
        "level",
        "kd",
        "age",
    ]
    assert_rows(
        unpivot_by_window(wide_df), [("a", 1, 5, 0.5, 20), ("a", 2, 5, None, 20)]
    )
