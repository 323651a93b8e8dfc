"""URL allowlist and blocklist matching by hash prefix, in pure Spark SQL.

Each URL is expanded into lookup expressions made of a host suffix and a path prefix. These are
equi-joined to the rules on a short SHA-256 prefix, and each match is verified with the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.tables import stored
from wattmill.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id, url, host, path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    the URL's path starts with the rule's path. The longest rule takes precedence, then the longer
    host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    Rows are deduplicated on ``page_id`` and ``url``, a null ID is treated like any other, and other
    columns are ignored. A null rule path is treated as empty. Rules with no host or verdict, or with
    a non-empty path that doesn't start with a slash, never match. The number of expressions per URL
    is bounded by the rules' distinct host label counts and path shapes, regardless of URL length.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must lie between 1 and 7")
    rules = stored(_hash_rules(rules, prefix_bytes))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    expanded = (
        parsed.withColumn("expression", F.explode_outer(_lookup_expressions(rules)))
        .select(*parsed.columns, F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", _digest_prefix(F.col("digest"), prefix_bytes))
    )
    candidates = lookup_join(
        expanded, rules.select("prefix", "rule_digest", "claim"), ["prefix"], "left"
    )
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), F.col("claim"))
    return (
        candidates.groupBy(parsed.columns)
        .agg(F.max(verified_match).alias("winner"))
        .select(
            *parsed.columns,
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.left(digest, F.lit(2 * prefix_bytes)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each valid rule with its digest and a ``claim`` struct that sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    path_shape = F.struct(
        F.length(path).alias("length"), path.endswith("/").alias("slash")
    )
    is_valid = (
        F.col("verdict").isNotNull()
        & (host != "")
        & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid)
        .select(
            _digest_prefix(F.sha2(rule, 256), prefix_bytes).alias("prefix"),
            F.sha2(rule, 256).alias("rule_digest"),
            precedence.alias("claim"),
            F.size(F.split(host, r"\.")).alias("labels"),
            path_shape.alias("cut"),
        )
        .distinct()
    )


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build all host suffix and path prefix combinations, limited to sizes that the rules use."""
    label_counts, path_shapes = rules.agg(
        F.collect_set("labels"), F.collect_set("cut")
    ).first()

    def to_sorted_array(values: Iterable[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def get_prefixes(trailing_slash: bool) -> Column:
        lengths = to_sorted_array(
            shape.length for shape in path_shapes if shape.slash == trailing_slash
        )
        return F.transform(lengths, lambda length: F.left("path", length))

    hosts = F.transform(
        to_sorted_array(label_counts),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    paths = F.array_union(
        F.filter(get_prefixes(True), lambda p: p.endswith("/")), get_prefixes(False)
    )
    return F.flatten(
        F.transform(
            F.array_distinct(hosts),
            lambda host: F.transform(paths, lambda p: F.concat(host, p)),
        )
    )
