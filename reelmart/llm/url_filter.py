"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built one path segment at a time, for all hosts at once:

1. Numbers and long hexadecimal ids in a segment become ``{n}`` and ``{id}``. Segments that are still rare among their
   siblings, such as article slugs, become ``*``.
2. Siblings with statistically similar labels are merged into ``{clean}`` or ``{suspect}``, so that their subtrees
   pool their labels.
3. A whole template is rejected if its smoothed bad-label rate is high.

A few labelled or rule-matched pages therefore determine the verdict for all pages with the same host and template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.constants import constant_table
from reelmart.functions.values import unique_column_name
from reelmart.operators.skew import salted_join
from reelmart.scratch import Stage, materialize, staging

ALLOW, BLOCK = "allow", "block"
# Rules are broadcast, so longer lists are rejected.
MAX_RULES = 1_000_000
COUNT_COLUMNS = ("labelled", "bad")


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds that control how paths are generalised into templates.

    A segment shared by fewer than ``min_paths`` distinct paths becomes a wildcard. A branch with at least
    ``min_labels`` labels is merged if its bad-label rate is within ``max_deviations`` standard errors of the pooled
    rate of all such siblings with the same majority label. Purity is the bad-label rate smoothed with ``prior_labels``
    pseudo-counts, half of them bad. Segments beyond ``max_depth`` are treated as part of the last segment.
    """

    min_paths: int = 3
    min_labels: int = 5
    max_deviations: float = 1.96
    prior_labels: float = 2.0
    min_purity: float = 0.8
    max_depth: int = 8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1),
        letters.upper(),
        letters,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to ``pages (page_id, url)``.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. The tree is
    trained on ``is_bad``, falling back to the rule's verdict where that is null. A page with no matching rule is
    blocked only if its template is rejected, so a host without any labels is allowed.

    A null URL, or one without ``://``, has an empty host and path and is classified like any other. Rows with the
    same host and path get the same verdict, and their labels are averaged into one. Empty input returns no rows.
    """
    page_col, join_key, template_col = (
        unique_column_name(pages, prefix) for prefix in ("page", "address", "learned")
    )
    with_rules = _with_matching_rule(pages, rules, page_col)
    page = F.col(page_col)
    with_rules = with_rules.withColumn(
        join_key, F.struct(page["host"].alias("host"), page["path"].alias("path"))
    )
    label = F.coalesce(
        F.lit(None) if is_bad is None else is_bad, page["rule"]["verdict"] == BLOCK
    )
    paths = with_rules.groupBy(F.col(join_key).alias("address")).agg(
        F.signum(F.count(label)).alias("labelled"),
        F.coalesce(F.avg(label.cast("int")), F.lit(0.0)).alias("bad"),
    )
    with staging(pages.sparkSession, "url-templates") as stage:
        templates = materialize(
            _score_templates(_build_tree(paths, settings, stage), settings)
        )

    scored = salted_join(
        with_rules, templates.toDF(join_key, template_col), join_key, spread="page_id"
    )
    is_rejected = F.col(template_col)["purity"] >= settings.min_purity
    output_columns = {
        "host": page["host"],
        "path": page["path"],
        "rule": F.concat(page["rule"]["host"], page["rule"]["path"]),
        "template": F.col(template_col)["template"],
        "purity": F.col(template_col)["purity"],
        "verdict": F.coalesce(
            page["rule"]["verdict"], F.when(is_rejected, BLOCK).otherwise(ALLOW)
        ),
    }
    return scored.withColumns(output_columns).drop(page_col, join_key, template_col)


def _with_matching_rule(
    pages: DataFrame, rules: Sequence[UrlRule], page_col: str
) -> DataFrame:
    """Add the struct column ``page_col`` with ``host``, ``path`` and the best matching ``rule``.

    Uses one broadcast join per distinct host depth (number of DNS labels) in the rules to avoid shuffling the pages.
    """
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules
    ):
        raise ValueError(
            f"Give at most {MAX_RULES} rules, each with a host and the verdict {ALLOW} or {BLOCK}"
        )
    rules_by_depth: dict[int, dict[str, list[dict]]] = {}
    for verdict, host, path in rules:
        priority = {
            "length": len(host + path),
            "depth": host.count(".") + 1,
            "verdict": verdict,
        }
        host_rules = rules_by_depth.setdefault(priority["depth"], {}).setdefault(
            host.lower(), []
        )
        host_rules.append(priority | {"host": host.lower(), "path": path})
    rule_type = (
        "struct<length: int, depth: int, verdict: string, host: string, path: string>"
    )
    url = F.col("url")
    page = F.col(page_col)
    lookup_col = unique_column_name(pages, "listed")
    null_rule = F.lit(None).cast(rule_type).alias("rule")
    pages = pages.withColumn(
        page_col,
        F.struct(url_host(url).alias("host"), url_path(url).alias("path"), null_rule),
    )
    for depth, rules_by_host in rules_by_depth.items():
        records = [
            {"host": host, "rules": host_rules}
            for host, host_rules in rules_by_host.items()
        ]
        lookup = constant_table(
            pages.sparkSession, records, f"host: string, rules: array<{rule_type}>"
        )
        same_domain = (
            F.substring_index(page["host"], ".", -depth) == F.col(lookup_col)["host"]
        )
        matching_rules = F.filter(
            F.col(lookup_col)["rules"],
            lambda rule: page["path"].startswith(rule["path"]),
        )
        updated_page = page.withField(
            "rule", F.greatest(page["rule"], F.array_max(matching_rules))
        )
        pages = pages.join(
            lookup.select(F.struct("*").alias(lookup_col)), same_domain, "left"
        )
        pages = pages.withColumn(page_col, updated_page).drop(lookup_col)
    return pages


def _build_tree(
    paths: DataFrame, settings: TemplateSettings, stage: Stage
) -> DataFrame:
    """Build the template tree and add each distinct path's leaf (host and template) as ``node``."""
    masked_path = F.regexp_replace(
        "address.path",
        r"(?i)(?<![a-z0-9])[0-9a-f][0-9a-f-]{14,}[0-9a-f](?![a-z0-9])",
        "{id}",
    )
    segments = F.split(
        F.regexp_replace(masked_path, "[0-9]+", "{n}"), "/", settings.max_depth + 1
    )
    root = F.struct("address.host", F.lit("").alias("template"))
    paths = stage(paths.withColumns({"segments": segments, "node": root}))
    leaves = []
    for depth in range(1, paths.agg(F.max(F.size("segments"))).first()[0] or 0):
        leaves.append(paths.filter(F.size("segments") <= depth))
        branch = F.struct("node", F.col("segments")[depth].alias("segment"))
        deeper_paths = paths.filter(F.size("segments") > depth).withColumn(
            "branch", branch
        )
        routed = salted_join(
            deeper_paths.drop("node"),
            _resolve_child_nodes(deeper_paths, settings, stage),
            "branch",
            spread="address",
        )
        paths = stage(routed.select(*paths.columns))
    for leaf_paths in leaves:
        paths = paths.union(leaf_paths)
    return paths


def _resolve_child_nodes(
    paths: DataFrame, settings: TemplateSettings, stage: Stage
) -> DataFrame:
    """Map each ``branch`` of one tree level to its child ``node``."""
    branches = paths.groupBy("branch").agg(
        F.count("*").alias("paths"), *_sum_columns(COUNT_COLUMNS)
    )
    majority_label = F.when(
        F.col("bad") * 2 > F.col("labelled"), "{suspect}"
    ).otherwise("{clean}")
    branches = stage(
        branches.withColumn(
            "parent", F.col("branch.node").withField("lean", majority_label)
        )
    )
    is_rare = (F.col("paths") < settings.min_paths) & (F.col("branch.segment") != "")
    is_testable = ~is_rare & (F.col("labelled") >= settings.min_labels)
    pooled_bad, pooled_labels = (
        F.sum(F.when(is_testable, F.col(name))) for name in ("bad", "labelled")
    )
    siblings = branches.groupBy("parent").agg(
        (pooled_bad / pooled_labels).alias("rate"), pooled_labels.alias("pool")
    )

    # Variance of the sample proportion, with a finite population correction for sampling without replacement.
    variance = F.expr("rate * (1 - rate) / labelled * (1 - labelled / pool)")
    deviation = F.abs(F.col("bad") / F.col("labelled") - F.col("rate"))
    has_siblings = is_testable & (F.col("pool") > F.col("labelled"))
    is_similar = F.when(
        has_siblings, deviation <= settings.max_deviations * F.sqrt(variance)
    )
    segment = (
        F.when(is_rare, "*")
        .when(is_similar, F.col("parent.lean"))
        .otherwise(F.col("branch.segment"))
    )
    node = F.struct(
        "parent.host",
        F.concat("parent.template", F.lit("/"), segment).alias("template"),
    )
    return salted_join(branches, siblings, "parent", spread="branch").select(
        "branch", node.alias("node")
    )


def _score_templates(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    purity = (F.col("bad") + settings.prior_labels / 2) / (
        F.col("labelled") + settings.prior_labels
    )
    templates = (
        paths.groupBy("node")
        .agg(*_sum_columns(COUNT_COLUMNS))
        .select("node", purity.alias("purity"))
    )
    scored = salted_join(
        paths.select("address", "node"), templates, "node", spread="address"
    )
    return scored.select(
        "address", F.struct("node.template", "purity").alias("learned")
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
