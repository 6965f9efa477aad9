"""Streams over dropped text files: routing, restarts, repeated batches and new checkpoints.

The files are made up for the tests.
"""

import os

import pytest

from carelake.plans.loads import load_employee_files
from carelake.sources import sinks

STUDENT = ",".join(["GP", "F", "17", *["x"] * 10, " 2 ", "+0", *["y"] * 15, "yes"])
FILES = {
    "employees/a+b %1.csv": "h\n1,Ann,Lee,7,2024-01-05\n2,Bo,,x,not a date,extra\n1,Ann,Lee,7,2024-03-01\n3,short\n\n",
    "employees/only_header.CSV": "emp_id,first_name,last_name,dept_id,join_date",
    "departments/d.txt": "h\n7,Heart,Oslo,12\n",
    "Employees/wrong_case.csv": "h\n1,Ann,Lee,7,2024-01-05\n",
    "top.csv": "h\n",
    "students/s1.csv": f"h\n{STUDENT}\n{STUDENT},more\n{STUDENT.replace(',17,', ',abc,')}\n1,2\n",
}


def drop(folder, files, at):
    """Write files that arrive a second apart."""
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (at + i, at + i))


@pytest.fixture
def landing(tmp_path):
    folder = str(tmp_path / "landing")
    drop(folder, FILES, 1000)
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_employee_files_load_as_csv(spark, landing, tmp_path):
    table = load_employee_files(spark, landing, "staged_of_test", str(tmp_path / "table"))
    assert table.count() == 5
    assert load_employee_files(spark, landing, "staged_of_test", str(tmp_path / "table")).count() == 5


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    good = spark.createDataFrame([(1,), (2,)], "n long")
    sinks.replace_table(spark, good, "numbers_of_test", "n BIGINT", str(tmp_path / "t"))
    with pytest.raises(Exception, match="made up"):
        sinks.replace_table(spark, good.selectExpr("if(n > 1, raise_error('made up'), n) AS n"), "numbers_of_test", "n BIGINT", str(tmp_path / "t"))
    assert rows(spark.table("numbers_of_test")) == [(1,), (2,)]
