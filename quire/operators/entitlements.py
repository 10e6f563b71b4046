"""Entitlements as data: which role may read which table, and which rows.

Roles, memberships, grants and row policies are tables, so audits and
filtered extracts are ordinary joins.  This is a reporting tool, not a
security boundary: anyone who can read the files can bypass it.

Tables used:

- ``roles(name, superuser, inherit, bypass_rls)``
- ``members(member, role)``: ``member`` is a member of ``role``
- ``grants(role, table_name, privilege)``
- ``policies(table_name, role, using)``: ``using`` is a SQL predicate over the table
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


COMPACT_EVERY = 32  # rounds after which what was found is written anew, so that plans stay short


def inheriting_members(roles: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (member, role) through which privileges flow: the member role must inherit."""
    inherit = roles.where(F.col("inherit")).select(F.col("name").alias("member"))
    return materialize(members.join(inherit, "member", "left_semi").select("member", "role").distinct())


def follow(start: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``start`` and everything that repeated ``step``s reach from it, each row once.

    Rows already found are not followed again, so cycles end; there is no
    limit on depth.
    """
    found = frontier = materialize(start.distinct())
    for done in itertools.count(1):
        frontier = materialize(step(frontier).distinct().join(found, found.columns, "left_anti"))
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)
        if done % COMPACT_EVERY == 0:
            found = materialize(found)


def effective_grants(roles: DataFrame, members: DataFrame, grants: DataFrame,
                     tables: Sequence[str], privilege: str = "SELECT") -> DataFrame:
    """(role, table_name, source) for every table a role can read.

    ``source`` is ``grant`` (granted to the role), ``inherited`` (granted to a
    role it inherits from) or ``superuser`` (superusers read every table).
    Readable tables are handed down from role to member, so only pairs of the
    result are ever stored.
    """
    edges = inheriting_members(roles, members)
    direct = grants.where(F.upper("privilege") == privilege).select("role", "table_name").distinct()
    readable = follow(direct, lambda known: known.join(edges, "role").select(F.col("member").alias("role"), "table_name"))
    everywhere = roles.where(F.col("superuser")).select(
        F.col("name").alias("role"), F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    best = (readable.withColumn("_how", F.lit(2))
            .unionByName(direct.withColumn("_how", F.lit(1)))
            .unionByName(everywhere.withColumn("_how", F.lit(0)))
            .groupBy("role", "table_name").agg(F.min("_how").alias("_how")))
    return best.join(roles.select(F.col("name").alias("role")).distinct(), "role", "left_semi").select(
        "role", "table_name",
        F.when(F.col("_how") == 0, "superuser").when(F.col("_how") == 1, "grant").otherwise("inherited").alias("source"))


def row_policy_extract(df: DataFrame, table: str, role: str, roles: DataFrame, members: DataFrame,
                       grants: DataFrame, policies: DataFrame, owner: str | None = None,
                       privilege: str = "SELECT") -> DataFrame:
    """Rows of ``df`` (stored as ``table``) that ``role`` may see.

    A read grant is needed first (superusers have all).  A superuser, the
    owner or a role with ``bypass_rls`` sees every row; otherwise only rows
    passing one of the policies that apply to the role (or to a role it
    inherits from).  With security on and no applicable policy, no rows.

    Only the memberships above ``role`` are followed.  The predicates that
    apply to it become one filter, so the driver reads their distinct texts;
    the rows themselves never leave the executors.
    """
    edges = inheriting_members(roles, members)
    me = roles.where(F.col("name") == role)
    held = follow(me.select(F.col("name").alias("role")),
                  lambda known: known.select(F.col("role").alias("member")).join(edges, "member").select("role"))
    granted = grants.where((F.upper("privilege") == privilege) & (F.col("table_name") == table)).join(
        held, "role", "left_semi").select(F.lit(True).alias("_granted")).limit(1)
    flags = me.select("superuser", (F.col("superuser") | F.col("bypass_rls") | F.lit(role == owner)).alias("_bypass"))
    gate = flags.join(granted, F.lit(True), "left").where(F.col("superuser") | F.col("_granted")).select("_bypass").limit(1)
    own = policies.where(F.col("table_name") == table)
    rules = own.join(held, "role", "left_semi").unionByName(own.where(F.col("role") == "public"))
    allowed = F.lit(False)
    for rule in rules.select("using").distinct().collect():
        allowed = allowed | F.coalesce(F.expr(rule["using"]), F.lit(False))
    return df.crossJoin(F.broadcast(gate)).where(F.col("_bypass") | allowed).drop("_bypass")
