"""Grants through inheriting memberships, superusers, and row-level policy extracts.

Role names, grants and policies are made up for the tests.
"""

from __future__ import annotations

import pytest

from quire.operators.entitlements import COMPACT_EVERY, effective_grants, row_policy_extract

ROLES = "name string, superuser boolean, inherit boolean, bypass_rls boolean"


@pytest.fixture()
def setup(spark):
    roles = spark.createDataFrame([
        ("admin", True, True, False), ("reader", False, True, False), ("auditor", False, True, True),
        ("clerk", False, True, False), ("temp", False, False, False), ("nobody", False, True, False),
        ("loop_a", False, True, False), ("loop_b", False, True, False),
    ], ROLES)
    members = spark.createDataFrame(
        [("clerk", "reader"), ("temp", "reader"), ("loop_a", "loop_b"), ("loop_b", "loop_a")],
        "member string, role string")
    grants = spark.createDataFrame(
        [("reader", "persons", "select"), ("auditor", "persons", "SELECT"), ("loop_a", "persons", "SELECT")],
        "role string, table_name string, privilege string")
    policies = spark.createDataFrame([("persons", "public", "id > 3")], "table_name string, role string, using string")
    persons = spark.createDataFrame([(i, f"p{i}") for i in range(1, 5)], "id int, name string")
    return roles, members, grants, policies, persons


def test_effective_grants(setup):
    roles, members, grants, _, _ = setup
    got = {(r["role"], r["table_name"]): r["source"] for r in
           effective_grants(roles, members, grants, ["persons", "other"]).collect()}
    assert got[("admin", "other")] == "superuser"
    assert got[("reader", "persons")] == "grant"
    assert got[("clerk", "persons")] == "inherited"
    assert ("temp", "persons") not in got  # does not inherit
    assert got[("loop_b", "persons")] == "inherited"  # cycles end
    assert ("nobody", "persons") not in got


@pytest.mark.parametrize("role,ids", [("admin", [1, 2, 3, 4]), ("auditor", [1, 2, 3, 4]), ("reader", [4]),
                                      ("clerk", [4]), ("nobody", []), ("temp", [])])
def test_row_policy(setup, role, ids):
    roles, members, grants, policies, persons = setup
    got = row_policy_extract(persons, "persons", role, roles, members, grants, policies)
    assert sorted(r["id"] for r in got.collect()) == ids


def test_long_membership_chain(spark):
    # Longer than the number of rounds after which intermediate results are compacted.
    n = COMPACT_EVERY + 5
    roles = spark.createDataFrame([(f"r{i}", False, True, False) for i in range(n)], ROLES)
    members = spark.createDataFrame([(f"r{i}", f"r{i - 1}") for i in range(1, n)], "member string, role string")
    grants = spark.createDataFrame([("r0", "t", "SELECT")], "role string, table_name string, privilege string")
    got = {r["role"]: r["source"] for r in effective_grants(roles, members, grants, ["t"]).collect()}
    assert got == {f"r{i}": "inherited" if i else "grant" for i in range(n)}
