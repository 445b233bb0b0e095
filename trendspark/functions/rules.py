"""Helpers for writing conditions and CASE expressions as declarative rules."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``otherwise``. A rule that evaluates to null does not match."""
    return F.coalesce(
        *[F.when(rule, name) for name, rule in rules.items()], F.lit(otherwise)
    )


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, or an empty string if none match."""
    return F.concat_ws(",", *[F.when(rule, name) for name, rule in rules.items()])


def explode_literals(values: Iterable) -> Column:
    """Explode a short list of literals, producing one row per value for each input row."""
    return F.explode(F.array(*[F.lit(value) for value in values]))
