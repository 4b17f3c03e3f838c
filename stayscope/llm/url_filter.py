"""URL filtering: fixed rules first, then the host's reputation.

Pages are labelled one by one, by default as bad if their url has a word for
gambling, adult, drug or advertising sites. The share of bad pages is estimated
for the suffix, the registered domain and the host in turn, each shrunk towards
the one above it by a beta-binomial prior whose weight comes from how much the
units of that level differ. A page without a rule is blocked if its host's share
lies above one half with near certainty, so one odd page doesn't condemn a host
and a clean page of a bad host goes too. Rules are no labels, as they concern
sections of sites and not their quality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.sources.tables import read_table

#: Verdict by host and path prefix; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Words of urls that label a page as bad.
BAD_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex",
             "slots", "spam", "viagra", "xxx")
#: Second-level labels under which a country's domains are registered.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Standard deviations that the blocked share must lie above one half.
CERTAINTY = 1.645
LEVELS = ("suffix", "domain", "host")
#: Parts that each host's pages are dealt into, as one host may have a large share of all.
HOST_PARTS = 16


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path starts the url's."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{own}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _prior_weight() -> Column:
    """The weight of a level's prior in pages, by moments: large if its units hardly differ."""
    total, blocked = F.sum("pages"), F.sum("blocked")
    share = blocked / total
    # Sum over units of pages * (own share - common share) ** 2
    between = F.sum(F.col("blocked") * F.col("blocked") / F.col("pages")) - blocked * share
    extra = between - (F.count("*") - 1) * share * (1 - share)
    most = (total - F.sum(F.col("pages") * F.col("pages")) / total - F.count("*") + 1) * share * (1 - share)
    likeness = F.least(F.greatest(F.coalesce(F.try_divide(extra, most), F.lit(0.5)), F.lit(0.001)), F.lit(0.999))
    return 1 / likeness - 1


def host_reputations(pages: DataFrame) -> DataFrame:
    """(host, blocked_share, blocked_at_least): each host's posterior mean and lower bound.

    ``pages``: (host, outcome), outcome 1 for a bad page, 0 for a good one and
    null for an unlabelled one. Without a labelled page in the host's domain
    nothing is known about it, and the lower bound is 0.
    """
    labels = F.split("host", r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.element_at(labels, -2).isin(*REGISTRIES)
    deep = F.when((F.size(labels) > 2) & country, 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    hosts = (pages.groupBy("host").agg(F.count("outcome").alias("pages"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("blocked"))
             .withColumn("suffix", last(deep)).withColumn("domain", last(deep + 1)))
    every = hosts.agg((F.coalesce(F.sum("blocked"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("pages"), F.lit(0)) + 1))
    found = hosts.select(*LEVELS, every.scalar().alias("share"))
    for level in LEVELS:
        units = hosts.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
        weight = units.filter("pages > 0").agg(_prior_weight()).scalar()
        found = (found.join(units, level)
                 .withColumn("weight", F.coalesce(weight, F.lit(1.0)))
                 .withColumn("size", F.col("pages") + F.col("weight"))
                 .withColumn("share", (F.col("blocked") + F.col("weight") * F.col("share")) / F.col("size"))
                 .withColumnRenamed("pages", f"{level}_pages").drop("blocked", "weight"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1))
    return found.select("host", F.col("share").alias("blocked_share"),
                        F.when(F.col("domain_pages") > 0, F.col("share") - CERTAINTY * spread).otherwise(0.0)
                        .alias("blocked_at_least"))


def bad_words_in(host: Column, path: Column) -> Column:
    """1 if the host or path has one of the bad words, 0 if not, null if there is no host."""
    words = F.split(F.lower(F.concat(host, path)), "[^a-z]+")
    return F.when(host != "", F.arrays_overlap(words, F.array(*map(F.lit, BAD_WORDS))).cast("long"))


def judge_urls(pages: DataFrame, rules: dict[str, str], outcome: Column | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_share) for every row of ``pages`` (page_id, url).

    ``outcome``: each page's label, from columns of ``pages``: 1 for a bad page,
    0 for a good one, null for none. By default the words of the url decide.

    A null url, or one without ``://``, has an empty host and path; such pages
    share the reputation of the empty host. Repeated rows are judged alike and
    count as pages of their own. Empty tables give no rows.
    """
    host, path = (F.coalesce(f(F.col("url")), F.lit("")) for f in (host_of, path_of))
    label = bad_words_in(host, path) if outcome is None else outcome.cast("long")
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("outcome"))
              .withColumn("rule", rule_of(F.col("host"), F.col("path"), rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in {"": "", **rules}.items() for x in pair])
    judged = judged.withColumn("ruled", verdicts[F.col("rule")])
    earned = F.when(F.col("blocked_at_least") > 0.5, "block").otherwise("allow")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))
    reputations = host_reputations(judged.select("host", "outcome")).withColumn("part", parts)
    dealt = judged.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_PARTS)))
    return dealt.join(reputations, ["host", "part"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", earned).alias("verdict"), "blocked_share")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
