"""Jobs against the outside market, compared with their reference SQL on ordinary and odd rows."""

import os

import pytest

from merchantlens.plans import competition, competition_sql, market, market_sql
from tests.oracle import assert_same_rows

JOBS = {
    "client_novelty": (market.client_novelty, market_sql.CLIENT_NOVELTY_SQL),
    "external_acquirer_match": (market.external_acquirer_match, market_sql.EXTERNAL_ACQUIRER_MATCH_SQL),
    "rate_spread_over_base": (market.rate_spread_over_base, market_sql.RATE_SPREAD_OVER_BASE_SQL),
    "bank_share_by_month": (competition.bank_share_by_month, competition_sql.BANK_SHARE_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name):
    job, statement = JOBS[name]
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), statement, path)
