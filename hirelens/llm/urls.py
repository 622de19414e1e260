"""Judge URLs by address rules that are indexed by their rarest literal word.

A rule is the beginning of an address, host first, and fits the host and all its
subdomains. Each rule is filed under the one of its words that the fewest
addresses hold; an address looks up its own words and runs the regular expressions
of the rules it finds there, not of all rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tables import stored

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``address``: host and path as they begin, ``*`` for any characters."""

    address: str
    verdict: str

    def expression(self) -> str:
        return r"^([^/]*\.)?" + ".*".join(re.escape(part) for part in self.address.split("*"))

    def words(self) -> list[str]:
        """Words that stand whole in every address the rule fits: a sign or the start on
        their left, a sign on their right."""
        return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.address)


@dataclass(frozen=True)
class HostWord:
    """A word that stands whole in the host, between dots and hyphens."""

    address: str
    verdict: str = BLOCK

    def expression(self) -> str:
        return rf"^([^/]*[^a-z0-9/])?{re.escape(self.address)}([^a-z0-9]|$)"

    def words(self) -> list[str]:
        return [self.address]


@dataclass(frozen=True)
class PathFolder:
    """A folder ``/name/`` anywhere in the path."""

    address: str
    verdict: str = BLOCK

    def expression(self) -> str:
        return "^[^/]*/(.*/)?" + re.escape(self.address.strip("/")) + "/"

    def words(self) -> list[str]:
        return re.findall("[A-Za-z0-9]+", self.address)


#: Words in the names of hosts for betting, pills, adult content, advertising, tracking, link farms, loans and pirated goods.
SPAM_WORDS = """
    casino casinos bet bets betting bookie bookies gambling jackpot jackpots poker roulette slots blackjack baccarat sportsbook
    pills viagra cialis levitra kamagra xanax valium tramadol phentermine ambien steroids
    adult porn porno xxx nsfw hentai milf camgirls livesex sexcam sexcams escort escorts erotic fetish nudes
    ads adserver adservers adserv adclick adtrack advert adverts banners popads popunder popup popups doubleclick
    tracker trackers tracking clicktrack affiliate affiliates
    spam linkfarm linkfarms backlinks clickbait
    payday quickloans fastcash getrich
    warez torrent torrents keygen keygens cracks cracked serials replica replicas
""".split()
#: Folders in which other sites keep such pages.
SPAM_FOLDERS = ("casino", "online-casino", "betting", "gambling", "poker", "porn", "xxx", "adult", "escorts", "viagra", "ads", "adserver", "banners", "popunder", "warez", "keygen")
SPAM_RULES = (*map(HostWord, SPAM_WORDS), *(PathFolder(f"/{name}/") for name in SPAM_FOLDERS))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    patterns: Sequence[UrlRule | HostWord | PathFolder] = SPAM_RULES,
    id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row for each row of ``pages``: id, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    The longest fitting rule decides; without one, the longest fitting pattern; without
    either, the url is allowed. A null url, or one without ``://``, has an empty host and
    path and is allowed. Repeated rows, null ids and empty tables are no obstacle; other
    columns play no part.
    """
    listed = [(r.address, r.verdict, r.expression(), n, r.words() or [""]) for n, rs in enumerate((patterns, rules)) for r in rs]
    names = ("rule", "verdict", "expression", "rank")
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in zip(names, r)], F.array(*map(F.lit, r[4])).alias("words")) for r in listed]
    seen = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if not rows:
        return seen.select(F.col("id").alias(id), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("pattern"), F.lit(ALLOW).alias("verdict"))
    table = pages.sparkSession.range(1).select(F.inline(F.array(*rows)))
    by_word = table.select("rule", "rank", "verdict", "expression", F.explode("words").alias("word"))

    # A word that every address holds, the empty one, finds rules that have no word of their own.
    addresses = seen.select(F.concat("host", "path").alias("address")).distinct()
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split("address", "[^A-Za-z0-9]+")))
    address_words = addresses.select("address", F.explode(words).alias("word"))
    held = address_words.join(F.broadcast(by_word.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("held"))
    rarest = F.min_by(F.struct("word", "verdict", "expression"), F.struct(F.coalesce("held", F.lit(0)), "word"))
    index = by_word.join(held, "word", "left").groupBy("rank", "rule").agg(rarest.alias("by")).select("rank", "rule", "by.*")

    # As many rows as there are rules, so every task can hold the index.
    fitting = address_words.join(F.broadcast(index), "word").where(F.regexp_like("address", F.col("expression")))
    best = lambda rank: F.max(F.when(F.col("rank") == rank, F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    found = stored(fitting.groupBy("address").agg(best(1).alias("by_rule"), best(0).alias("by_pattern")), "judged")
    judged = seen.withColumn("address", F.concat("host", "path")).join(found, "address", "left")
    return judged.select(
        F.col("id").alias(id),
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.col("by_pattern.rule").alias("pattern"),
        F.coalesce("by_rule.verdict", "by_pattern.verdict", F.lit(ALLOW)).alias("verdict"),
    )
