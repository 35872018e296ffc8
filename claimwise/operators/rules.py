"""Ordered rule evaluation over per-member flag sets.

A rule fires when all of its ``all_of`` variables (if any) and at least one
of its ``any_of`` variables (if any) are in the member's current set; firing
removes ``zero_vars`` and then adds ``set_vars``.  Rules run in order and
later rules see the changes of earlier ones, so the evaluation is a left
fold over the rule list, done with ``F.aggregate`` per member row.

The rule list of each model is one array value (a few hundred rules at
most) attached to members by an equi-join on the model, broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.operators.relational import broadcast_if_small


def _fires(acc: Column, rule: Column) -> Column:
    all_of, any_of = rule["all_of"], rule["any_of"]
    # ``forall`` over an empty list is true, so an empty all_of needs no separate test.
    all_ok = F.forall(all_of, lambda v: F.array_contains(acc, v))
    any_ok = (F.size(any_of) == 0) | F.arrays_overlap(acc, any_of)
    return all_ok & any_ok


def fold_rules(flags: Column, rules: Column) -> Column:
    """Final flag set after applying ``rules`` (array of rule structs, in order) to ``flags``."""
    return F.aggregate(
        rules,
        flags,
        lambda acc, r: F.when(
            _fires(acc, r), F.array_union(F.array_except(acc, r["zero_vars"]), r["set_vars"])
        ).otherwise(acc),
    )


def rule_lists(rules: DataFrame, key: str = "model", order: str = "rule_id") -> DataFrame:
    """One row per ``key`` with its rules as an array of structs sorted by ``order``."""
    item = F.struct(
        F.col(order).alias("rule_order"),
        F.col("all_of"),
        F.col("any_of"),
        F.col("set_vars"),
        F.col("zero_vars"),
    )
    return rules.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("rules"))


def apply_ordered_rules(members: DataFrame, rules: DataFrame, key: str = "model", flags: str = "flags") -> DataFrame:
    """Apply each member's model rules to its ``flags`` array.

    ``members`` has ``key`` and ``flags``; ``rules`` has ``key``, ``rule_id``,
    ``all_of``, ``any_of``, ``set_vars``, ``zero_vars``.  Members of a model
    without rules keep their flags.  The result replaces ``flags``.
    """
    lists = broadcast_if_small(rule_lists(rules, key))
    joined = members.join(lists, on=key, how="left")
    empty = F.array().cast("array<struct<rule_order:int,all_of:array<string>,any_of:array<string>,"
                           "set_vars:array<string>,zero_vars:array<string>>>")
    return joined.withColumn(flags, fold_rules(F.col(flags), F.coalesce(F.col("rules"), empty))).drop("rules")
