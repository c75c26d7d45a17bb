"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.mixing import MixPlan, Source, plan_mix
from reelmart.llm.url_filter import ALLOW, BLOCK, UrlRule

# Language predictions below this score were little better than chance.
MIN_LANGUAGE_SCORE = 0.5
# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHUFFLE_KEY = "epoch-1"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def plan_source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, _round_robin_weights, [MIX_BUDGET], MAX_REPEATS)


def shard_dimensions(size: Column) -> list[Column | str]:
    """Return the dimensions that readers filter on: language, source and log-scaled size."""
    return ["lang", "source", F.log(size)]


def _round_robin_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))
