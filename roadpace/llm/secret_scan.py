"""Detect credentials and use ownership counts to distinguish live secrets from examples.

A tutorial key appears in the repositories of many unrelated owners, while a leaked key is confined to its owner.
Each candidate is therefore hashed, and its distinct repositories and owners are counted across the corpus.
The scan outputs hashes and offsets, never plaintext secrets. It uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roadpace.llm.corpus import read_corpus, format_spans, text_or_empty
from roadpace.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Regex rule with leftmost, non-overlapping matches. `group` captures a secret of at least `min_length` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# These produce many false positives, so a match is reported only if it passes the ownership and randomness checks.
LOOSE_RULES = (
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 8),
    Rule("random_token", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,}"),
)
_RULES = BASE_RULES + LOOSE_RULES
# Substrings that mark a value as a placeholder.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 7


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Return `doc_id` and `findings` for each input row, with findings sorted by start offset and then by rule.

    A finding has `start` and `end` (zero-based code point offsets, end exclusive); its `kind`; the secret's
    `secret_sha256`, `owners` and `repositories`; and a `verdict`:

    - `example`: appears under at least `min_owners` owners and in at least `min_repositories` repositories;
    - `placeholder`: does not look random;
    - `live`: looks random and has one owner;
    - `shared`: looks random and has several owners, but does not meet the `example` thresholds.

    `BASE_RULES` matches are always reported. `LOOSE_RULES` matches must be live or shared and must not overlap a
    base match. Null counts as one owner or repository. Duplicate rows get identical findings and do not affect the
    counts. Null and empty texts have no findings.
    """
    scanned = materialize(_scan(docs, owner_col, repository_col))
    candidates = materialize(_add_match_offsets(scanned))
    is_example = (col("owners") >= min_owners) & (
        col("repositories") >= min_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    kind = array(*(lit(rule.kind) for rule in _RULES))[col("rule")].alias("kind")
    finding = struct(
        "start",
        "rule",
        "end",
        kind,
        "secret_sha256",
        "owners",
        "repositories",
        "verdict",
    )
    # Both sides of the join are materialized, so AQE can split the skewed partition of a secret found in most documents.
    findings = (
        candidates.join(
            materialize(count_owners_and_repositories(candidates)), "secret_sha256"
        )
        .withColumn("verdict", verdict)
        .filter((col("rule") < len(BASE_RULES)) | col("verdict").isin("live", "shared"))
        .groupBy("row")
        .agg(
            transform(
                sort_array(collect_list(finding)), lambda x: x.dropFields("rule")
            ).alias("findings")
        )
    )
    return (
        scanned.select("row", "doc_id")
        .join(findings, "row", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct `owners` and `repositories` per `secret_sha256`. Each step uses map-side partial aggregation."""
    return (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(count("*").alias("owners"), F.sum("count").alias("repositories"))
    )


def _scan(docs: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    """Apply all rules in a single pass over the texts and return each row's match metadata as `matches`."""
    extracted = docs.select(
        "doc_id",
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
        text_or_empty().alias("text"),
        *(
            regexp_extract_all(text_or_empty(), lit(rule.pattern), 0).alias(rule.kind)
            for rule in _RULES
        ),
    )
    return extracted.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "owner",
        "repository",
        concat(
            *(
                _extract_rule_matches(rule_idx, rule)
                for rule_idx, rule in enumerate(_RULES)
            )
        ).alias("matches"),
    )


def _extract_rule_matches(rule_idx: int, rule: Rule) -> Column:
    """Return an array with one metadata struct per match of `rule`.

    Spark's regex extraction returns no offsets, so `advances` records the distance between consecutive match ends.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule_idx).alias("rule"),
            length(match).alias("length"),
            (length(gap) + length(match)).alias("advances"),
            (length(secret) >= rule.min_length).alias("long_enough"),
            sha2(secret, 256).alias("secret_sha256"),
            _looks_random(secret).alias("looks_random"),
        )

    gaps = F.slice(split("text", rule.pattern), 1, size(rule.kind))
    return when(
        size(rule.kind) > 0, zip_with(rule.kind, gaps, build_match_struct)
    ).otherwise(array())


def _looks_random(secret: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9][A-Za-z]|^AKIA")
        & ~secret.rlike(_PLACEHOLDER)
        & has_enough_distinct_chars
    )


def _add_match_offsets(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate with `start` and `end` offsets. No window partition spans multiple documents."""
    rule_window = Window.partitionBy("row", "rule").orderBy("position")
    doc_window = Window.partitionBy("row").orderBy("start", "rule")
    doc_window_desc = Window.partitionBy("row").orderBy(desc("start"), desc("rule"))
    is_base = col("rule") < len(BASE_RULES)
    overlaps_base = (
        F.max(when(is_base, col("end"))).over(doc_window) > col("start")
    ) | (F.min(when(is_base, col("start"))).over(doc_window_desc) < col("end"))
    return (
        scanned.select(
            "row",
            "owner",
            "repository",
            posexplode("matches").alias("position", "match"),
        )
        .select("row", "owner", "repository", "position", "match.*")
        .repartition("row")
        .withColumn("end", F.sum("advances").over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .filter("long_enough")
        .withColumn("overlapped", coalesce(overlaps_base, lit(False)))
        .filter(is_base | ~col("overlapped"))
        .select(
            "row",
            "owner",
            "repository",
            "rule",
            "start",
            "end",
            "secret_sha256",
            "looks_random",
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating the document as a repository and its source as the owner."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", name)).cast("long").alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ),
    )
