"""Reports written as CSV (whole or split by band) read back to the same rows."""

import os
import tempfile

import pytest

from merchantlens.plans import competition, growth, offers
from merchantlens.sources.files import read_csv, write_report


def ddl(df):
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("job", [competition.bank_share_quarterly, offers.offer_market_gap,
                                 competition.settlement_bank_by_terminal_month])
def test_csv_round_trip(spark, odd, job):
    report = job(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    write_report(report, path)
    back = read_csv(spark, path, ddl(report)).select(*report.columns)
    assert back.count() == report.count()
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0


def test_csv_split_by_band_round_trip(spark, sf001):
    bands = growth.winner_bands(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bands")
    write_report(bands, path, partition_by=("scheme",))
    schema = ddl(bands.drop("scheme"))
    back = read_csv(spark, path, schema + ", scheme string").select(*bands.columns)
    folders = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
    assert folders == sorted(f"scheme={r[0]}" for r in bands.select("scheme").distinct().collect())
    assert back.exceptAll(bands).count() == 0 and bands.exceptAll(back).count() == 0
