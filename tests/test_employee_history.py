"""The employee history against a SQL statement of it, and made-up files that are loaded in different orders."""

import datetime as dt

import pytest

from carelake.operators.employee_history import add_employee_files
from carelake.schemas import LANDING_LINES

FILES = {
    "employees/a.csv": (1, ["1,Ann,Lee,10,2024-01-01", "2,Bo,Ek,,2024-01-01"]),
    "employees/b.csv": (2, ["1,Ann,Lee,20,2024-01-01", "1,Ann,Old,20,2023-01-01", ",No,Id,1,2024-01-01"]),
    "employees/c.csv": (3, ["1,Ann,Lee,10,2024-01-01", "2,Bo,Ek,,2024-01-01"]),
    "employees/d.csv": (3, ["1,Ann,Lee,10,2024-01-01", "2,Bo,Ek,7,2024-01-01"]),
}
WANT = {(1, 1, 10, "a", 1, 2), (1, 2, 20, "b", 2, 3), (1, 3, 10, "c", 3, None), (2, 1, None, "a", 1, 3), (2, 2, 7, "d", 3, None)}


def landed(spark, names):
    rows = []
    for name in names:
        day, lines = FILES[f"employees/{name}.csv"]
        at = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
        # The header arrives first and sets the time of the file.
        rows += [(f"employees/{name}.csv", i + 1, line, at + dt.timedelta(hours=i)) for i, line in enumerate(["emp_id,first_name,last_name,dept_id,join_date", *lines])]
    return spark.createDataFrame(rows, LANDING_LINES)


@pytest.mark.parametrize("loads", [["abcd"], ["a", "b", "c", "d"], ["dc", "b", "a"], ["ab", "ab", "cda"]])
def test_the_order_of_loads_changes_nothing(spark, tmp_path, loads):
    table = f"history_{'_'.join(loads)}"
    for names in loads:
        history = add_employee_files(spark, landed(spark, names), table, str(tmp_path))
    rows = history.collect()
    got = {(r.emp_id, r.version, r.dept_id, r.source_file[10:-4], r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows}
    assert got == WANT and len(rows) == len(WANT)


def test_a_load_that_stopped_halfway_is_applied_by_the_next(spark, tmp_path, monkeypatch):
    from carelake.operators import employee_history as module

    def stop(*args):
        raise RuntimeError("stopped")

    add_employee_files(spark, landed(spark, "a"), "history_stopped", str(tmp_path))
    with monkeypatch.context() as m:
        m.setattr(module, "publish_snapshot", stop)
        with pytest.raises(RuntimeError):
            add_employee_files(spark, landed(spark, "bc"), "history_stopped", str(tmp_path))
    assert add_employee_files(spark, landed(spark, "d"), "history_stopped", str(tmp_path)).count() == len(WANT)
