"""Loan lists with local number formats; the lines are made up for the test."""

import datetime as dt

from merchantlens.plans.loan_files import load_loan_file
from merchantlens.sources import Lake


def test_whole_and_broken_lines(spark, tmp_path):
    lines = ["1234567;2025-01-01;1.234.567,5;12;5,05%", "00000001;2025-02-01;0,1;;", "12345678;2025-03-01;99", "7;2025-03-01", ";;;;"]
    path = tmp_path / "loans.csv"
    path.write_text("\n".join(lines) + "\n")
    lake = Lake(spark, str(tmp_path))
    got = {tuple(r) for r in load_loan_file(lake, str(path)).collect()}
    march = dt.date(2025, 3, 1)
    assert got == {("01234567", dt.date(2025, 1, 1), 1234567.5, 12, 0.0505, True), ("00000001", dt.date(2025, 2, 1), 0.1, None, None, True),
                   ("12345678", march, 99.0, None, None, False), ("00000007", march, None, None, None, False), (None, None, None, None, None, True)}
    assert lake.load("loan_file_loans").count() == 3
    assert {r.line for r in lake.load("loan_file_quarantine").collect()} == set(lines[2:4])
    assert {r.loaded: r.n_lines for r in lake.load("loan_file_counts").collect()} == {True: 3, False: 2}
