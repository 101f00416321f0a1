"""URL filters: block and allow rules that also reach a page's aliases.

A rule is a host and a path prefix. Pages that redirect to each other, or name
each other (or a common address) as canonical, are one page under several
names. A block decided for one name therefore holds for all of them, unless an
allow rule speaks for a name itself. Nothing else makes two addresses one page:
they may differ in their query alone and still be unrelated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import ascii_lower, read_table
from kirana.llm.components import connected_components

#: host, path prefix, verdict
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_TAG = r"(?is)<(?:link|meta)\b[^>]*>"


def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Append ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``.

    Every page looks its host and the domains above it up by equality, so the
    work is the number of host labels, not pages times rules. Of equally long
    rules an allow wins.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    addresses = pages.select("host", "path").distinct()
    best = (addresses.withColumn("domain", F.explode(domains))
            .join(rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict"), "domain")
            .where(F.expr("startswith(path, prefix)"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(F.concat("domain", "prefix")).alias("n"), (F.col("verdict") == "allow").alias("allow"),
                                F.concat("domain", "prefix").alias("rule"), "verdict")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(pages["*"], F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict")))


def address_of(url: Column) -> Column:
    """What names a page on its server: host, path and query, without scheme and fragment."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit(""))
    return F.concat(host_of(url), F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest)))


def _without_dots(path: Column) -> Column:
    """``path`` with ``.`` and ``..`` steps taken."""
    taken = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, step)))
    return F.array_join(taken, "/")


def linked_address(link: Column, host: Column, path: Column) -> Column:
    """The address that a link on the page ``host`` and ``path`` leads to; NULL for links to no page, such as mail."""
    link = F.regexp_replace(link, r"(?s)#.*", "")
    target, query = F.regexp_extract(link, r"(?s)^([^?]*)", 1), F.regexp_extract(link, r"(?s)(\?.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1))
    inside = F.when(target == "", F.when(path == "", "/").otherwise(path)).when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(folder, target))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), address_of(link))
            .when(F.startswith(link, F.lit("//")), address_of(F.concat(F.lit("http:"), link)))
            .when(~link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(host, _without_dots(inside), query)))


def alias_edges(pages: DataFrame) -> DataFrame:
    """``(a, b)``: a page's address and one that its redirects or canonical links name."""
    tags = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_TAG), F.lit(0))
    named = F.transform(
        F.filter(tags, lambda t: t.rlike(r"""(?i)rel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh""")),
        lambda t: F.regexp_extract(t, r"""(?i)(?:href|url)\s*=\s*["']?([^"'\s>]+)""", 1))
    url = F.col("url")
    return (pages.where(host_of(url) != "")
            .select(address_of(url).alias("a"), host_of(url).alias("host"), path_of(url).alias("path"), F.explode(named).alias("link"))
            .where("link <> ''").select("a", linked_address(F.col("link"), F.col("host"), F.col("path")).alias("b")))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: host, path, rule and verdict.

    The longest fitting rule decides. A page without one takes the decisions on
    its aliases: allowed if an allow rule speaks for one of them, else blocked
    if a block rule does, else allowed. Pages whose URL is NULL or has no
    ``://`` have an empty host and path, no alias, and are allowed.
    """
    judged = matching_rule(
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                     F.when(host_of(F.col("url")) != "", address_of(F.col("url"))).alias("address")), rules)
    groups = connected_components(alias_edges(pages.select("url", "html"))).withColumnRenamed("node", "address")
    grouped = judged.join(groups, "address", "left").withColumn("alias_group", F.coalesce("component", "address"))
    decided = (grouped.where("rule_verdict is not null and alias_group is not null").groupBy("alias_group")
               .agg(F.min("rule_verdict").alias("alias_verdict")))  # allow sorts before block
    return (grouped.join(decided, "alias_group", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"), "alias_group"))


def url_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts of the block and allow rules on every crawled page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
