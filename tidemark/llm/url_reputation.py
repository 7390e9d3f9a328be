"""Judging urls by rules and by the reputation of their hosts.

A host seen on few pages says little by itself, so its share of bad pages is
shrunk towards that of its registered domain, which is shrunk towards its suffix
and that towards the whole crawl: a beta-binomial prior at every level, with
strengths estimated from how much the groups differ. A host is blocked when the
lower bound of its posterior share of bad pages is too high.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")
#: Host names that advertise gambling, pills or tracking.
SPAM_NAMES = r"casino|poker|\bbets?\b|betting|jackpot|pills|pharma|viagra|\bads?\b|adserv|track(er|ing)?\b"
MAX_BAD_SHARE, BOUND_DEVIATIONS = 0.25, 1.64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; NULL where none does.

    ``rules`` maps ``host/path`` to allow or block. A rule fits its host and all
    subdomains when the url's path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _levels(host: Column) -> tuple[Column, Column]:
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.+$", "")
    two = "|".join(s.replace(".", r"\.") for s in TWO_LABEL_SUFFIXES)
    suffix = F.regexp_extract(name, rf"(?:^|\.)((?:{two})|[^.]*)$", 1)
    domain = F.regexp_extract(name, rf"([^.]*\.(?:{two})|[^.]*\.[^.]*|[^.]*)$", 1)
    return domain, suffix


def _strength(groups: DataFrame, bad: str, n: str, mean: str) -> float:
    """Pages that a prior is worth, by moments: few when groups differ widely from their parent."""
    share, m = F.col(bad) / F.col(n), F.col(mean)
    r = groups.agg(F.sum(F.col(n) * (share - m) ** 2), F.sum(m * (1 - m)), F.sum(F.col(n) * m * (1 - m))).first()
    spread, noise, most = (x or 0.0 for x in r)
    if spread <= noise or most <= noise:
        return 1000.0
    return min(1000.0, max(0.1, (most - noise) / (spread - noise) - 1))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host in ``outcomes`` (host, bad).

    Returns host, n_pages, n_bad, bad_share and bad_share_low, the lower bound.
    Rows whose ``bad`` is NULL are unlabelled: they add a host but no evidence.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k"))
    domain, suffix = _levels(F.col("host"))
    hosts = materialize(counts.withColumns({"domain": domain, "suffix": suffix}))
    total = hosts.agg(F.sum("k"), F.sum("n")).first()
    overall = (total[0] or 0) / total[1] if total[1] else 0.0

    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n_s"), F.sum("k").alias("k_s"))
    m1 = _strength(suffixes.where("n_s > 0").withColumn("m", F.lit(overall)), "k_s", "n_s", "m")
    suffixes = suffixes.withColumn("m_s", (F.col("k_s") + m1 * overall) / (F.col("n_s") + m1))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n_d"), F.sum("k").alias("k_d")).join(suffixes, "suffix")
    m2 = _strength(domains.where("n_d > 0"), "k_d", "n_d", "m_s")
    domains = domains.select("suffix", "domain", ((F.col("k_d") + m2 * F.col("m_s")) / (F.col("n_d") + m2)).alias("m_d"))
    judged = hosts.join(domains, ["suffix", "domain"])
    m3 = _strength(judged.where("n > 0"), "k", "n", "m_d")

    weight = F.col("n") + m3
    share = (F.col("k") + m3 * F.col("m_d")) / weight
    low = F.greatest(F.lit(0.0), share - BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1)))
    return judged.select("host", F.col("n").alias("n_pages"), F.col("k").alias("n_bad"), share.alias("bad_share"), low.alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], bad: Column, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Verdict on every url of ``pages`` (page_id, url): the longest fitting rule's, else the host's.

    ``bad`` marks a page's labelled outcome (NULL: unlabelled); it may use the
    columns ``host`` and ``path``. Urls without a host share one reputation, that of
    the empty host. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), *[c for c in pages.columns if c not in ("page_id", "url", "host", "path", "html")])
    reputation = host_reputation(split.select("host", bad.alias("bad")))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split.select("page_id", "host", "path").join(reputation, "host", "left")
    verdict = F.coalesce(ruled, F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "n_pages", "bad_share", "bad_share_low")
