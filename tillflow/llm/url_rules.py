"""Allow or block URLs using allowlist/blocklist rules and association rules mined from labelled URLs.

No Python runs on the executors: mining uses Spark's FP-growth, and everything else is Spark SQL.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import ascii_lower, join_on_row_key, null_to_empty, row_key
from tillflow.operators.lookup import lookup_join
from tillflow.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Longer tokens are hashed, so the size of the rule index is bounded by the number of rules.
_TOKEN_CHARS = 32

_WIDEST_GROWN_BASKET = 12


class ListedRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def named(cls, verdict: str, name: str) -> "ListedRule":
        """The rule for a name such as ``example.net/en/``; a bare host stands for all its paths."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: str = "url") -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def url_tokens(url: str = "url") -> Column:
    """Split a URL into distinct alphabetic tokens, prefixed by component: ``host:casino``, ``path:de``."""

    def tokenize(component: str, group_index: int) -> Column:
        text = F.lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, group_index))
        return F.transform(
            F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0),
            lambda word: F.concat(
                F.lit(f"{component}:"),
                F.when(F.length(word) <= _TOKEN_CHARS, word).otherwise(F.md5(word)),
            ),
        )

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_count: int = 20,
    min_confidence: float = 0.7,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine token-to-verdict association rules from all rows of ``labelled`` (page_id, url, unwanted).

    Returns every rule of up to ``max_rule_tokens`` tokens that meets ``min_support`` (a fraction of
    rows), ``min_count`` and ``min_confidence``, and has higher confidence than each of its sub-rules with
    one token fewer. The columns are ``tokens`` (rarest first), ``verdict``, ``confidence`` and ``support``.

    Unlabelled rows are dropped and duplicates count once. Without labels, the result is empty.
    """
    label = F.when(F.col("unwanted"), BLOCK).otherwise(ALLOW).alias("label")
    valid_rows = labelled.filter(F.col("unwanted").isNotNull())
    examples = materialize(
        valid_rows.select(_page_key(), "url", label).distinct(), "examples"
    )
    n_examples = max(1, examples.count())
    count_threshold = max(min_count, min_support * n_examples)

    tokens = examples.select("row", "label", F.explode(url_tokens()).alias("token"))
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("n_urls"))
    frequent_tokens = materialize(
        token_counts.filter(F.col("n_urls") >= count_threshold), "tokens"
    )
    by_page = lookup_join(tokens, frequent_tokens, ["token"], "semi").groupBy(
        "row", "label"
    )
    baskets = materialize(
        by_page.agg(F.sort_array(F.collect_list("token")).alias("own")).drop("row"),
        "baskets",
    )

    candidates = _mine_candidate_rules(
        baskets, count_threshold / n_examples, max_rule_tokens
    )
    rule_index = materialize(
        _sort_tokens_by_rarity(candidates, frequent_tokens), "proposals"
    )
    n_correct = F.sum(F.when(F.col("label") == F.col("verdict"), F.col("count")))
    scored_rules = (
        _match_rules(baskets.groupBy("own", "label").count(), rule_index)
        .groupBy("tokens", "verdict")
        .agg(
            (n_correct / F.sum("count")).alias("confidence"), n_correct.alias("support")
        )
        .filter(
            (F.col("support") >= count_threshold)
            & (F.col("confidence") >= min_confidence)
        )
        .withColumn("support", F.col("support") / n_examples)
    )
    return materialize(
        _drop_redundant_rules(materialize(scored_rules, "associations")), "rules"
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (page_id, url).

    The longest match in ``listed_rules`` takes precedence and is reported in ``rule``. Otherwise, the
    highest-confidence rule from ``mine_rules`` whose tokens all occur in the URL applies, and is reported
    in ``mined_rule`` and ``confidence``. If no rule matches, the URL is allowed. Ties resolve to block.
    The result also includes ``page_id``, ``host`` and ``path``.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Long URLs are not
    truncated. Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    return _compute_verdicts(pages, listed_rules, mined_rules).drop("row")


def drop_blocked(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return the rows of ``pages`` that ``classify_urls`` allows, preserving all columns."""
    blocked = (
        _compute_verdicts(pages, listed_rules, mined_rules)
        .filter(F.col("verdict") == BLOCK)
        .select("row")
        .distinct()
    )
    return join_on_row_key(pages, materialize(blocked, "blocked"), "anti", _page_key())


def _page_key() -> Column:
    return row_key("page_id", ("url",))


def _mine_candidate_rules(
    baskets: DataFrame, min_support: float, max_tokens: int
) -> DataFrame:
    """Generate candidate rules (tokens, verdict), a superset of those that meet ``min_support``.

    FP-growth enumerates every subset of a frequent basket, which is infeasible for a URL with dozens
    of frequent tokens. For these wide baskets, small subsets are enumerated directly. The split loses
    no rules, since a globally frequent itemset is frequent in at least one of the two groups.
    """
    min_support = min(1.0, min_support * (1 - 1e-9))
    is_wide = F.size("own") > _WIDEST_GROWN_BASKET
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow_baskets = baskets.filter(~is_wide).select(
        F.array_append("own", F.col("label")).alias("items")
    )
    verdicts = F.lit([ALLOW, BLOCK])
    candidates = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(narrow_baskets)
        .freqItemsets.filter(F.size("items").between(2, max_tokens + 1))
        .select(
            F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
            F.explode(F.array_intersect("items", verdicts)).alias("verdict"),
        )
    )

    wide_baskets = baskets.filter(is_wide)
    count_threshold = min_support * wide_baskets.count()
    subsets = (
        wide_baskets.groupBy("own", "label")
        .count()
        .withColumn("tokens", F.array().cast("array<string>"))
    )
    for _ in range(max_tokens):
        subsets = subsets.select("*", F.posexplode("own")).select(
            F.slice("own", F.col("pos") + 2, F.size("own")).alias("own"),
            F.array_append("tokens", F.col("col")).alias("tokens"),
            "label",
            "count",
        )
        subset_counts = subsets.groupBy("tokens", "label").agg(
            F.sum("count").alias("count")
        )
        candidates = candidates.union(
            subset_counts.filter(F.col("count") >= count_threshold).drop("count")
        )
    return candidates.distinct()


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_tokens = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    parent_rules = rules.select(
        F.col("tokens").alias("shorter"), "verdict", F.col("confidence").alias("bar")
    )
    rule_pairs = rules.withColumn("shorter", parent_tokens).join(
        parent_rules, ["shorter", "verdict"]
    )
    redundant = rule_pairs.filter(F.col("confidence") <= F.col("bar")).select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "anti")


def _sort_tokens_by_rarity(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", F.explode("tokens")).join(
        token_counts, "token"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("n_urls", "token")))["token"]
    regrouped = rule_tokens.groupBy(*rules.columns).agg(sorted_tokens.alias("ordered"))
    return regrouped.withColumn("tokens", F.col("ordered")).drop("ordered")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules whose tokens are all in ``own``, using each rule's rarest token as the join key."""
    rule_index = rules.withColumn("token", F.col("tokens")[0])
    has_all_tokens = F.forall("tokens", lambda token: F.array_contains("own", token))
    return lookup_join(
        urls.withColumn("token", F.explode_outer("own")),
        rule_index,
        ["token"],
        "inner",
        has_all_tokens,
    )


def _best_mined_rule(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    urls = pages.select(_page_key(), F.coalesce(url_tokens(), F.array()).alias("own"))
    best_rule = F.max(F.struct("confidence", "verdict", "tokens"))
    return _match_rules(urls, mined_rules).groupBy("row").agg(best_rule.alias("mined"))


def _best_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            listed_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _compute_verdicts(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    urls = pages.select(
        _page_key(), "page_id", url_host().alias("host"), url_path().alias("path")
    )
    with_rules = urls.withColumn("listed", _best_listed_rule(listed_rules)).join(
        _best_mined_rule(pages, mined_rules), "row", "left"
    )
    applied_mined_rule = F.when(F.col("listed").isNull(), F.col("mined"))
    return with_rules.select(
        *urls.columns,
        F.col("listed.name").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join(applied_mined_rule["tokens"], " & ").alias("mined_rule"),
        applied_mined_rule["confidence"].alias("confidence"),
    )
