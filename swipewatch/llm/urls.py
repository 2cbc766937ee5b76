"""URL filtering by hashed host-suffix and path-prefix expressions.

Testing every URL against every rule requires a nested loop join. Instead, each URL is expanded into the few
expressions that a rule could equal, and these are equi-joined with the rules on a short prefix of their SHA-256
digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

from swipewatch.llm.frames import AliasedFrame
from swipewatch.operators.joins import join_smaller
from swipewatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_URL_KEY = ["host", "path"]
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to ``block``,
    then to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and has ASCII letters lowercased; the path ends before ``?`` or ``#``. A URL
    that is null or has no ``://`` has an empty host and path, and matches no rule. A rule without a host, or with a
    verdict other than ``allow`` or ``block``, is ignored; a null rule path matches every path. Every row gets a
    verdict, including duplicates and URLs of any length. Input columns are preserved unless an output column has the
    same name. Either table may be empty.
    """
    aliased = AliasedFrame(pages)
    url = coalesce(aliased["url"], lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = aliased.rows.withColumns({"host": _ascii_lower(host), "path": path})
    hashed_rules = _hash_rules(rules, prefix_bytes)

    lookup_digests = _build_lookup_digests(
        parsed.select(*_URL_KEY), hashed_rules, prefix_bytes
    )
    candidates = join_smaller(
        lookup_digests, hashed_rules.drop("labels", "characters"), ["prefix"], "inner"
    )
    matches = candidates.filter(col("digest") == col("rule_digest"))
    best_matches = matches.groupBy(*_URL_KEY).agg(F.max("precedence").alias("winner"))
    verdicts = materialize(
        best_matches.select(*_URL_KEY, "winner.rule", "winner.verdict")
    )
    with_verdicts = join_smaller(parsed, verdicts, _URL_KEY, "left").fillna(
        {"verdict": default}
    )
    return aliased.restore(with_verdicts, *_URL_KEY, "rule", "verdict")


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of a host and path. ``?`` is a safe delimiter because neither URL part contains it."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    precedence = struct(
        length(concat(host, path)).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        verdict,
    )
    hashed = rules.filter((host != "") & verdict.isin(ALLOW, BLOCK)).select(
        substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        precedence.alias("precedence"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("characters"),
    )
    return materialize(hashed.distinct())


def _build_lookup_digests(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Hash each URL's host suffix and path prefix for every rule shape (host label count and path length).

    The number of distinct shapes depends on the length of the rules, not on the number of rules.
    """
    rule_shapes = rules.agg(
        to_json(collect_set(struct("labels", "characters")))
    ).first()[0]
    rule_shapes = from_json(
        lit(rule_shapes), "array<struct<labels: int, characters: int>>"
    )
    host, path = col("host"), col("path")
    exploded = urls.select("*", inline(rule_shapes))
    applicable = exploded.filter(
        (col("labels") <= size(split(host, r"\.")))
        & (col("characters") <= length(path))
    )
    digest = _digest(
        expr("substring_index(host, '.', -labels)"), left(path, "characters")
    )
    hashed = applicable.select(*_URL_KEY, digest.alias("digest"))
    return hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))
