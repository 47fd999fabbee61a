"""Test consolidated group totals against a brute-force traversal of the ownership hierarchy."""

import random
from collections import Counter

import pytest

from ledgerloom.operators.reporting.ownership import consolidate_groups
from tests.support.building import make_ledger_row, table
from tests.support.comparing import collect_sorted_rows

RNG = random.Random(3)
OWNERSHIP_STRUCTURES = {
    "no owners": {1: None, 2: 99},
    "own owner": {1: 1, 2: 1},
    "long chain": {key: key + 1 for key in range(300)},
    "long ring": {key: (key + 1) % 70 for key in range(70)},
    "rings of even length below smaller keys": {
        **{key: key + 1 for key in range(20)},
        20: 17,
        30: 31,
        31: 30,
        -5: 30,
    },
    "random": {key: RNG.choice([None, *range(210)]) for key in range(200)},
}


@pytest.mark.parametrize(
    "owners", OWNERSHIP_STRUCTURES.values(), ids=OWNERSHIP_STRUCTURES
)
def test_groups_match_brute_force(spark, owners):
    member_counts, revenue = Counter(), Counter()
    for member in owners:
        ancestor, visited = member, set()
        while ancestor in owners and ancestor not in visited:
            visited.add(ancestor)
            member_counts[ancestor] += 1
            revenue[ancestor] += member**2
            ancestor = owners[ancestor]

    entities = [
        {"entity": f"E{key}", "entity_key": key, "parent_key": owner}
        for key, owner in owners.items()
    ]
    ledger_rows = [
        make_ledger_row("2024-01-31", "Actual", "4001", key**2, f"E{key}")
        for key in owners
    ]
    groups = consolidate_groups(
        table(spark, "fact_pnl", ledger_rows), table(spark, "dim_entity", entities)
    )
    expected = sorted(
        (f"E{key}", member_counts[key], revenue[key], key**2) for key in owners
    )
    assert (
        collect_sorted_rows(groups, "entity", "members", "revenue", "own_ebitda")
        == expected
    )


def test_rejects_duplicate_entity_key(spark):
    entities = table(
        spark,
        "dim_entity",
        [{"entity": name, "entity_key": 1, "parent_key": 1} for name in "AB"],
    )
    with pytest.raises(ValueError, match="entity_key"):
        consolidate_groups(table(spark, "fact_pnl", []), entities)
