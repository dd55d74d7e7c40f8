import datetime as dt
import re
from decimal import Decimal

import pytest

from merchantlens.plans import competition as jobs
from merchantlens.plans import competition_sql as sql
from merchantlens.sources import Lake
from merchantlens.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows

CASES = [
    (jobs.settlement_bank_by_terminal_month, sql.SETTLEMENT_BANK_BY_TERMINAL_MONTH_SQL),
    (jobs.terminal_monthly_volume, sql.TERMINAL_MONTHLY_VOLUME_SQL),
    (jobs.merchant_bank_month_panel, sql.MERCHANT_BANK_MONTH_PANEL_SQL),
    (jobs.principal_bank, sql.PRINCIPAL_BANK_SQL),
    (jobs.bank_share_quarterly, sql.BANK_SHARE_QUARTERLY_SQL),
    (jobs.bank_name_mapping_audit, sql.BANK_NAME_MAPPING_AUDIT_SQL),
    (jobs.program_loans_by_bank_month, sql.PROGRAM_LOANS_BY_BANK_MONTH_SQL),
    (jobs.settlement_switch_counts, sql.SETTLEMENT_SWITCH_COUNTS_SQL),
    (jobs.principal_bank_switches, sql.PRINCIPAL_BANK_SWITCHES_SQL),
    (jobs.program_loan_bank_capture, sql.PROGRAM_LOAN_BANK_CAPTURE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


def test_principal_bank_switches_against_pandas(spark, sf001):
    import pandas as pd

    from merchantlens.plans import competition

    pb = competition.principal_bank(spark, sf001).select("document", "month", "bank", "trailing_3m").toPandas()
    pb = pb[pb["trailing_3m"] > 0]
    pb["month"] = pd.to_datetime(pb["month"])
    prev = pb.assign(month=pb["month"] + pd.DateOffset(months=1)).rename(columns={"bank": "from_bank"})
    both = pb.merge(prev[["document", "month", "from_bank"]], on=["document", "month"])
    both = both[both["bank"] != both["from_bank"]]
    want = {(m.date(), f, t): n for (m, f, t), n in both.groupby(["month", "from_bank", "bank"]).size().items()}
    got = {(r.month, r.from_bank, r.to_bank): r.n_documents
           for r in competition.principal_bank_switches(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_refresh_publishes_the_tables_it_sums_up(spark, odd):
    got = jobs.competition_tables_refresh(spark, odd).toPandas()
    assert not got.duplicated(["table", "month"]).any()
    for name, value in (("settlement_bank_by_terminal_month", None), ("terminal_monthly_volume", "amount"),
                        ("merchant_bank_month_panel", "amount"), ("principal_bank", "trailing_3m")):
        rows, found = Lake(spark, odd).published(name).toPandas(), got[got.table == name].set_index("month")
        assert found.n_rows.to_dict() == rows.groupby("month").size().to_dict()
        if value is None:
            assert found.total.isna().all()
        else:
            sums = rows.assign(v=rows[value].astype(float)).groupby("month").v.sum(min_count=1)
            assert found.total.to_dict() == pytest.approx(sums.to_dict(), nan_ok=True)


def merchant_tables(spark, folder):
    """Two merchants made up for the test; the first has two terminals and moves one of them in March."""
    first, second, day = "11111111000111", "22222222000122", dt.datetime(2025, 1, 5)
    rows = {
        "terminals": [("t1", first, day), ("t2", first, day), ("t3", second, day)],
        "settlement_changes": [("t1", "NORTE", "x", day), ("t1", "SUL", "x", dt.datetime(2025, 3, 2)), ("t2", "NORTE", "x", day), ("t3", "SUL", "x", day)],
        "terminal_volume": [("t1", dt.date(2025, month, 3), Decimal(100 * month), 1, dt.datetime(2025, month, 4)) for month in (1, 2, 3, 3)]
                           + [("t2", dt.date(2025, 2, day), Decimal(5), 1, dt.datetime(2025, 2, 20)) for day in (1, 2)],
        "bank_codes": [("NORTE", "settlement_name", "Norte"), ("SUL", "settlement_name", "Sul")],
        "program_loans": [], "pix_transfers": [],
        "merchant_months": [(first, dt.datetime(2025, 2, 1), *[None] * 6, True, False, None, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}")
    return Lake(spark, str(folder))


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they are planned for tables that are too large to be copied to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def dealt_by(df):
    """The columns by which each shuffle of a plan deals its rows out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"([A-Za-z_]+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_panel_shuffles_its_months_once(spark, tmp_path, shuffled_joins):
    """Amounts and documents meet a terminal before its months become rows."""
    lake = merchant_tables(spark, tmp_path)
    panel = jobs.build_panel(lake, volume=jobs.terminal_volume_table(lake))
    assert sum("month" in keys for keys in dealt_by(panel)) == 2  # the latest changes, and the result
    got = {(r.document_number[0], r.month.month, r.bank): (r.amount, r.n_terminals) for r in panel.collect() if r.month.month <= 4}
    assert got == {("1", 1, "Norte"): (100, 2), ("1", 2, "Norte"): (210, 2), ("1", 3, "Norte"): (0, 1), ("1", 3, "Sul"): (300, 1),
                   ("1", 4, "Norte"): (0, 1), ("1", 4, "Sul"): (0, 1), **{("2", month, "Sul"): (0, 1) for month in (1, 2, 3, 4)}}


def test_flags_meet_the_merchant_not_its_months(spark, tmp_path, shuffled_joins):
    best = jobs.build_principal_bank(merchant_tables(spark, tmp_path))
    assert ["document", "month"] not in dealt_by(best)
    got = {r.month.month: (r.bank, r.n_banks, r.trailing_3m, r.acquirer_a_active_30d) for r in best.collect() if r.document[0] == "1"}
    assert [got[month] for month in (1, 2, 3, 5, 6)] == [
        ("Norte", 2, 100, None), ("Norte", 2, 310, True), ("Norte", 2, 310, None), ("Sul", 2, 300, None), ("Norte", 2, 0, None)]


def test_volume_is_shuffled_once(spark, tmp_path, shuffled_joins):
    volume = jobs.build_terminal_monthly_volume(merchant_tables(spark, tmp_path))
    assert dealt_by(volume) == [["terminal_code", "month"]]
    assert {(r.terminal_code, r.month.month, int(r.amount), r.n_batches) for r in volume.collect()} == {
        ("t1", 1, 100, 1), ("t1", 2, 200, 1), ("t1", 3, 300, 1), ("t2", 2, 10, 2)}
