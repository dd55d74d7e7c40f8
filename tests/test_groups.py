"""Economic groups against a plain search over companies and partners."""

import pytest

from merchantlens.plans import groups
from merchantlens.sources import Lake


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_a_plain_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    lake = Lake(spark, path)
    registry = [(r.cpf_cnpj[:8], r.partner_documents or []) for r in lake.read("establishments").collect()]
    loans = lake.read("market_loans").collect()
    roots = {root for root, _ in registry} | {r.root_document_number.rjust(8, "0") for r in loans}
    owner = {root: root for root in roots}

    def top(root):
        while owner[root] != root:
            root = owner[root]
        return root

    seen = {}
    for root, ids in registry:
        for partner in ids:
            if partner and partner.strip():
                a, b = sorted((top(root), top(seen.setdefault(partner, root))))
                owner[b] = a
    want = {}
    for root in roots:
        want.setdefault(top(root), [0, 0, 0, 0.0, 0, 0])[0] += 1
    for root in seen.values():
        want[top(root)][1] += 1
    for r in loans:
        row = want[top(r.root_document_number.rjust(8, "0"))]
        row[2] += 1
        row[3] += r.credit or 0.0
        row[4] += bool(r.eligible_over30_mob3)
        row[5] += bool(r.eligible_over30_mob3 and r.over30_mob3)
    got = {r.group_id: r for r in groups.economic_group_exposure(spark, path).collect()}
    assert got.keys() == want.keys()
    for group, row in want.items():
        g = got[group]
        assert [g.n_companies, g.n_partners, g.n_loans, g.credit_total, g.n_eligible, g.n_over30] == pytest.approx(row)
        assert g.share_over30 == (pytest.approx(row[5] / row[4]) if row[4] else None)


def test_chains_of_partners_are_one_group(spark):
    pairs = [(f"{i:08d}", f"p{i + d}") for i in range(60) for d in (0, 1)] + [("99999999", "alone")]
    got = groups.group_of_companies(spark.createDataFrame(pairs, "root string, partner string")).collect()
    assert {r.group_id for r in got} == {"00000000"} and len(got) == 60
