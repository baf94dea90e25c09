"""Weight lookup and credited player slot of a label."""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, SLOT_BY_PREFIX, ScoringConfig

# Weights are kept as exact decimals until results are reported, so sums do
# not depend on the order in which Spark adds them.
WEIGHT_TYPE = "decimal(18,9)"


@functools.lru_cache(maxsize=16)
def _weight_map(gateway: object, weights: tuple) -> Column:
    pairs = []
    for name, value in weights:
        pairs.extend([F.lit(name), F.lit(value).cast(WEIGHT_TYPE)])
    return F.create_map(*pairs)


def label_weight(label: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Weight of a label, matched exactly; 0 for 'Other' and unknown labels.
    The literal map is built once per JVM and weight table."""
    zero = F.lit("0").cast(WEIGHT_TYPE)
    if not cfg.weights:
        return zero
    weights = tuple(sorted((name, str(value)) for name, value in cfg.weights.items()))
    return F.coalesce(F.try_element_at(_weight_map(SparkContext._gateway, weights), label), zero)


def credited_slot(label: Column) -> Column:
    """Player slot (1, 2 or 3) a label credits, by its first word; null for none."""
    expr = None
    for prefix, slot in SLOT_BY_PREFIX:
        hit = label.startswith(prefix)
        expr = F.when(hit, F.lit(slot)) if expr is None else expr.when(hit, F.lit(slot))
    return expr.cast("int")


def slot_value(slot: Column, first: Column, second: Column, third: Column) -> Column:
    """The value of the credited slot's column; null when no slot is credited."""
    return F.when(slot == 1, first).when(slot == 2, second).when(slot == 3, third)
