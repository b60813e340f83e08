"""Judging URLs by rules and by the reputation of their host.

Labelled pages give each host a count of good and bad outcomes. Most hosts have
few, so each rate is shrunk by a beta-binomial prior towards that of the
registered domain, which is shrunk towards its suffix, and that towards the
whole. How strongly follows from the spread of each level's rates around those
of the level above. A host is blocked when even the lower bound of its bad rate is high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import if_small
from salesmart.session import materialize

#: Second-level labels that belong to the suffix under a country's domain, as in co.uk.
SHARED_LABELS = "ac|co|com|edu|gov|net|org"
#: Standard deviations below the mean at which the bound lies, and the bad rate that blocks.
DEVIATIONS, BLOCKED_FROM = 2.0, 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain; an IP address is a domain of its own, and all of them share an empty suffix."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    address = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    suffix = F.regexp_extract(name, rf"((?:(?<=\.)(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]*))$", 1)
    domain = F.regexp_extract(name, rf"((?:[^.]+\.)?(?:(?<=\.)(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]*))$", 1)
    return F.when(address, F.lit("")).otherwise(suffix), F.when(address, name).otherwise(domain)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else nulls.

    ``rules`` maps host and path, such as ``example.com/en/``, to a verdict. A
    rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        own, _, begin = name.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{begin}")
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame, above: Column) -> float:
    """How many outcomes the rate ``above`` counts as for each group (method of moments).

    Rates of groups spread around it by chance alone, which the number of
    outcomes explains, and by real differences, which make the prior weaker.
    """
    chance = above * (1 - above)
    row = groups.agg(
        F.sum(chance * (F.col("total") - 1)).alias("room"),
        F.sum(F.col("total") * F.pow(F.col("bad") / F.col("total") - above, 2) - chance).alias("beyond"),
    ).first()
    if not row["room"]:
        return 10.0
    return min(1000.0, max(2.0, row["room"] / row["beyond"] - 1)) if row["beyond"] > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float, float]:
    """Bad rates from labelled pages, given as columns ``url`` and ``bad`` (boolean).

    Returns tables of hosts (host, bad, total), of domains and of suffixes with
    their shrunken rate, the rate of all pages, and the strength of a host's prior.
    Rows with a null in either column don't count.
    """
    host, _ = url_parts(F.col("url"))
    suffix, domain = _suffix_and_domain(F.col("host"))
    hosts = materialize(
        outcomes.select(host.alias("host"), F.col("bad").cast("long").alias("bad")).dropna().where("host <> ''")
        .groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("total"))
        .withColumns({"suffix": suffix, "domain": domain})
    )
    sums = [F.sum("bad").alias("bad"), F.sum("total").alias("total")]
    whole = hosts.agg(*sums).first()
    mean = (1 + (whole["bad"] or 0)) / (2 + (whole["total"] or 0))
    suffixes, domains = hosts.groupBy("suffix").agg(*sums), hosts.groupBy("suffix", "domain").agg(*sums)
    shrunk = lambda towards, strength: (F.col("bad") + strength * towards) / (F.col("total") + strength)
    suffixes = materialize(suffixes.select("suffix", shrunk(F.lit(mean), _strength(suffixes, F.lit(mean))).alias("suffix_rate")))
    domains = domains.join(if_small(suffixes), "suffix")
    domains = materialize(domains.select("domain", shrunk(F.col("suffix_rate"), _strength(domains, F.col("suffix_rate"))).alias("domain_rate")))
    strength = _strength(hosts.join(if_small(domains), "domain"), F.col("domain_rate"))
    return hosts.select("host", "bad", "total"), domains, suffixes, mean, strength


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and ``bad_rate_bound`` to every row of ``pages``.

    A fitting rule decides; else the host's reputation does, from ``outcomes``.
    A host without outcomes takes the rate of its domain, suffix or of all. Rows
    with a null or odd URL have an empty host and stay; columns already named
    like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "bad_rate_bound")
    hosts, domains, suffixes, mean, strength = host_reputation(outcomes)
    host, path = url_parts(F.col(f"_row.{url}"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_row"))
    rows = rows.withColumns({"host": host, "path": path})
    suffix, domain = _suffix_and_domain(F.col("host"))
    rows = rows.withColumns({"suffix": suffix, "domain": domain})
    for table, key in ((hosts, "host"), (domains, "domain"), (suffixes, "suffix")):
        rows = rows.join(if_small(table), key, "left")
    prior = F.coalesce("domain_rate", "suffix_rate", F.lit(mean))
    bad = F.coalesce("bad", F.lit(0)) + strength * prior
    total = F.coalesce("total", F.lit(0)) + strength
    rate = bad / total
    bound = F.greatest(rate - DEVIATIONS * F.sqrt(rate * (1 - rate) / (total + 1)), F.lit(0.0))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = rows.withColumns({"bad_rate_bound": bound, "rule": rule, "verdict": verdict})
    verdict = F.coalesce("verdict", F.when(F.col("bad_rate_bound") > BLOCKED_FROM, "block").otherwise("allow"))
    own = [F.col(f"_row.`{c}`") for c in pages.columns if c not in new]
    return judged.withColumn("verdict", verdict).select(*own, *new)
