"""Classify URLs with allow/block rules, falling back to host reputation in the link graph.

Trust propagates along links from trusted seed hosts, as in personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", VLDB 2004). Distrust propagates backwards from blocked seeds,
since the spam signal is linking to a bad host (Krishnan and Raj, AIRWeb 2006).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.rows import ascii_lower, text_or_empty
from tallyhouse.operators.joins import attach, union_all
from tallyhouse.scratch import materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, adult, drug, spam and tracking sites, matched as whole hostname tokens.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_URL = r"(?s)://([^/?#]*)([^?#]*)"
# Userinfo, a trailing dot and a port don't affect host identity, so they are stripped.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?:[0-9]*\z|\.\z"
# Comments and scripts match in full without capturing, so links inside them are ignored.
_LINKED_HOST = (
    r"""(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"""
    r"""|<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
) -> DataFrame:
    """Return a `verdict` for each row of `pages_df` (`page_id`, `url`, `html`).

    The longest matching `rule` applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's `distrust` is at least `threshold` and exceeds its `trust`. `seeds` are
    hosts with a known `verdict`, such as a blocklist of any size; `default_seeds` is used if
    omitted. Hosts in links and seeds are matched ignoring case, userinfo, port and trailing dot.

    A URL that is null or lacks `://` gets an empty `host` and `path` and is allowed. Null HTML
    yields no links, and duplicate rows get identical results.
    """
    host = ascii_lower(regexp_extract(text_or_empty("url"), _URL, 1))
    path = regexp_extract(text_or_empty("url"), _URL, 2)
    linked_hosts = array_distinct(
        regexp_extract_all(text_or_empty("html"), lit(_LINKED_HOST), 1)
    )
    parsed_df = pages_df.select(
        "page_id", host.alias("host"), path.alias("path"), linked_hosts.alias("linked")
    )
    with scratch_tables(pages_df.sparkSession) as store:
        rule_matches_df = parsed_df.withColumns(
            {"site": _normalise_host("host"), "fit": _longest_matching_rule(rules)}
        )
        rule_verdicts_df = store(rule_matches_df.select("*", "fit.*").drop("fit"))
        normalised_df = rule_verdicts_df.select(
            col("site").alias("host"), "verdict", "linked"
        )
        links_df = normalised_df.select("host", explode("linked").alias("target"))
        links_df = links_df.withColumn("target", _normalise_host("target"))
        if seeds is None:
            seeds = default_seeds(normalised_df, links_df)
        scores_df = compute_host_scores(
            links_df, seeds.select(_normalise_host("host").alias("host"), "verdict")
        )

        trust = coalesce("trust", lit(0.0))
        distrust = coalesce("distrust", lit(0.0))
        link_verdict = when(
            (distrust >= threshold) & (distrust > trust), BLOCK
        ).otherwise(ALLOW)
        return materialize(
            attach(
                rule_verdicts_df, scores_df.withColumnRenamed("host", "site"), "site"
            ).select(
                "page_id",
                "host",
                "path",
                "rule",
                coalesce("verdict", link_verdict).alias("verdict"),
                trust.alias("trust"),
                distrust.alias("distrust"),
            )
        )


def default_seeds(rule_verdicts_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Derive seed hosts from `SUSPECT_WORDS` matches and the majority rule verdict of their pages.

    Crawls tend to exclude bad hosts, so hosts seen only as a link `target` are also checked.
    """
    crawled_df = rule_verdicts_df.select("host", "verdict", lit(True).alias("is_page"))
    hosts_df = crawled_df.unionByName(
        links_df.selectExpr("target AS host"), allowMissingColumns=True
    )
    page_count = count("is_page")
    verdict = (
        when(arrays_overlap(split("host", "[.-]"), lit(list(SUSPECT_WORDS))), BLOCK)
        .when(2 * count_if(col("verdict") == BLOCK) > page_count, BLOCK)
        .when(2 * count_if(col("verdict") == ALLOW) > page_count, ALLOW)
    )
    return hosts_df.groupBy("host").agg(verdict.alias("verdict")).dropna()


def compute_host_scores(
    links_df: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from `seeds`.

    `links_df` holds edges from `host` to `target`. Each seed starts with a score of 1, so scores
    are comparable across graph sizes. Each iteration multiplies a host's latest score delta by
    `damping` and splits it evenly among its neighbours, until the remaining iterations could add
    no more than `tolerance` to the sum of all scores. Links are deduplicated and self-links are
    ignored.
    """
    with scratch_tables(links_df.sparkSession) as store:
        valid_links_df = links_df.filter(
            "host != target AND host != '' AND target != ''"
        )
        bidirectional_expr = (
            f"stack(2, '{ALLOW}', host, target, '{BLOCK}', target, host)"
        )
        edges_df = valid_links_df.selectExpr(
            f"{bidirectional_expr} AS (verdict, host, neighbour)"
        ).distinct()
        weights_df = edges_df.groupBy("verdict", "host").agg(
            (damping / count("*")).alias("share")
        )
        edges_df = store(attach(edges_df, weights_df, "verdict", "host", how="inner"))

        score_deltas = [
            store(
                seeds.select("verdict", "host", lit(1.0).alias("score"))
                .dropna()
                .distinct()
            )
        ]
        # Each delta totals at most `damping` times the last, so a geometric series bounds the rest.
        residual_bound = zeroifnull(F.sum("score")) * damping / (1 - damping)
        while score_deltas[-1].agg(residual_bound).first()[0] >= tolerance:
            propagated_df = (
                edges_df.join(score_deltas[-1], ["verdict", "host"])
                .groupBy("verdict", col("neighbour").alias("host"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            score_deltas.append(store(propagated_df))

        def sum_scores(verdict: str) -> Column:
            # Round so that floating-point summation order cannot change a verdict.
            return F.round(
                F.sum(when(col("verdict") == verdict, col("score")).otherwise(0)), 9
            )

        return materialize(
            union_all(score_deltas)
            .groupBy("host")
            .agg(sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust"))
        )


def _normalise_host(column: str) -> Column:
    return regexp_replace(ascii_lower(col(column)), _HOST_STRIP_PATTERN, "")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))
