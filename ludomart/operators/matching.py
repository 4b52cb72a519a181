"""Resolve unique key conflicts as if the candidate rows were inserted one at a time."""

from collections.abc import Sequence
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.operators.graphs import connected_components
from ludomart.operators.joins import SALT_BUCKETS, lookup_join, union_all
from ludomart.operators.ranks import top_n_per_group
from ludomart.scratch import materialize, scratch_scope

Key = Sequence[str]

# Maximum number of candidates per conflict group that are resolved sequentially in one pass.
BLOCK_SIZE = 100_000


def resolve_key_conflicts(
    claims: DataFrame,
    existing: DataFrame,
    order: str,
    keys: Sequence[Key],
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``order`` values of the accepted candidate rows in ``claims``, which is read several times.

    A candidate is accepted unless it shares a unique key with an ``existing`` row or an earlier accepted
    candidate. With multiple keys, decisions form dependency chains, since a rejected candidate does not
    block later ones. Two exact passes then alternate until no candidates are pending:

    * Accept every candidate that is the earliest pending one on all of its keys. This resolves any
      number of duplicates of one key at once.
    * Split the rest into conflict groups (connected components over shared keys). Groups are processed
      in parallel, and the earliest ``block`` candidates in each are resolved in order. This handles
      long chains, where the first pass advances only one step at a time.
    """
    claims = pending = claims.select(
        order, *dict.fromkeys(column for key in keys for column in key)
    )
    # As long as the candidate keys fit in a broadcast, the existing rows are scanned without a shuffle.
    existing_keys = [
        existing.select(*key).join(
            claims.select(*key).distinct(), list(key), "left_semi"
        )
        for key in keys
    ]
    if len(keys) == 1:
        grouped = union_all([claims, *existing_keys]).groupBy(*keys[0])
        earliest = grouped.agg(
            F.min(order).alias(order), F.every(F.isnotnull(order)).alias("is_free")
        )
        return earliest.filter("is_free").select(order)
    for key, existing_values in zip(keys, existing_keys):
        pending = _exclude_existing_keys(pending, existing_values, [key])
    with scratch_scope(claims.sparkSession) as retain:
        pending, accepted = materialize(pending), []
        for resolve in cycle(
            (_find_uncontested_candidates, partial(_resolve_sequentially, block=block))
        ):
            accepted.append(materialize(resolve(pending, order, keys)))
            pending = materialize(_exclude_existing_keys(pending, accepted[-1], keys))
            if pending.isEmpty():
                return retain(union_all(accepted).select(order))


def _exclude_existing_keys(
    claims: DataFrame, existing: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Return the candidates that share no key with any ``existing`` row."""
    for key in keys:
        claims = lookup_join(claims, existing.select(*key), *key, how="left_anti")
    return claims


def _earliest_per_key(claims: DataFrame, order: str, key: Key) -> DataFrame:
    """Return each key value with the ``order`` of its earliest candidate."""
    return claims.groupBy(*key).agg(F.min(order).alias(order))


def _find_uncontested_candidates(
    claims: DataFrame, order: str, keys: Sequence[Key]
) -> DataFrame:
    uncontested = claims
    for key in keys:
        uncontested = uncontested.join(
            _earliest_per_key(claims, order, key).select(order), order, "left_semi"
        )
    return uncontested


def _with_conflict_groups(
    claims: DataFrame, order: str, keys: Sequence[Key]
) -> DataFrame:
    """Add ``_conflict``, a conflict group ID equal to the ``order`` of the group's earliest candidate."""
    with_earliest = (
        lookup_join(
            claims, _earliest_per_key(claims, order, key).toDF(*key, "_first"), *key
        )
        for key in keys
    )
    components = connected_components(
        union_all(df.select(order, "_first") for df in with_earliest)
    )
    joined = claims.join(components.toDF(order, "_conflict"), order, "left")
    return joined.withColumn("_conflict", F.coalesce("_conflict", order))


def _resolve_sequentially(
    claims: DataFrame, order: str, keys: Sequence[Key], block: int
) -> DataFrame:
    """Resolve the earliest ``block`` candidates of each conflict group and return the accepted ones.

    Later candidates cannot affect these decisions.
    """

    def resolve_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(order)
        used_keys = set()
        accepted_mask = []
        for candidate in group.to_pylist():
            candidate_keys = {
                tuple((column, candidate[column]) for column in key) for key in keys
            }
            accepted_mask.append(used_keys.isdisjoint(candidate_keys))
            if accepted_mask[-1]:
                used_keys |= candidate_keys
        return group.filter(accepted_mask)

    salted = _with_conflict_groups(claims, order, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(order), F.lit(SALT_BUCKETS))
    )
    earliest = top_n_per_group(
        top_n_per_group(salted, ["_conflict", "_salt"], [order], block),
        ["_conflict"],
        [order],
        block,
    )
    return (
        earliest.groupBy("_conflict")
        .applyInArrow(resolve_group, earliest.schema)
        .select(claims.columns)
    )
