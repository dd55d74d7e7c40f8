import pytest

from merchantlens.plans import outcomes
from merchantlens.plans import outcomes_sql as sql
from tests.oracle import assert_same_rows

CASES = [(outcomes.lost_loans_by_awareness, sql.LOST_LOANS_BY_AWARENESS_SQL), (outcomes.principal_bank_retention, sql.PRINCIPAL_BANK_RETENTION_SQL),
         (outcomes.rating_model_power, sql.RATING_MODEL_POWER_SQL), (outcomes.volume_around_loans, sql.VOLUME_AROUND_LOANS_SQL)]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), statement, data_dir)
