"""Allow or block URLs: by rules, and where no rule fits, by what blocked URLs look like.

A rule names a host with all its subdomains and the beginning of a path; of the rules that fit,
the longest decides. The URLs that rules allow or block train two character models, variable-
order Markov chains smoothed by escaping to shorter contexts. Any other URL gets the difference
of the two log-likelihoods per character, and is blocked below a cutoff. The cutoff is the one
that tells a fifth of the rules' own URLs, kept out of the training, apart best: with the
highest mean of the shares of allowed and blocked URLs that it puts right.

A missing URL or one without ``://`` has an empty host and path and is allowed, as is every
URL when the rules fit none or all to one side. Repeated URLs count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.scoring import add_up, byte_strings, string_scores
from tidewell.llm.store import keep

ALLOW, BLOCK = "allow", "block"
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
HELD_OUT = 5
STEPS = 100  # cutoffs tried per unit of log10 likelihood per character
GROUPS = {BLOCK: 0, ALLOW: 1}


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2)."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def compare_likelihoods(urls: DataFrame) -> DataFrame:
    """Rows (row, text, trained) with ``difference``: per character, how much likelier each URL is as an
    allowed one (log10). trained: the verdict that the URL is an example of, or null."""
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("group"), F.lit(v).alias("verdict")) for v, g in GROUPS.items()]))
    both = urls.select("text", "trained", groups.alias("as")).select(
        "text", "as.group", F.coalesce(F.col("trained") == F.col("as.verdict"), F.lit(False)).alias("trained"))
    sign = F.when(F.shiftright("key", 48) == GROUPS[ALLOW], 1).otherwise(-1)
    table = keep(string_scores(both, lower=False).groupBy(F.col("key").bitwiseAND(F.lit((1 << 48) - 1)).alias("key"))
                 .agg(F.max("n").alias("n"), F.sum(sign * F.col("score")).alias("difference")), "url-strings")
    rows = urls.select(F.struct("row", F.octet_length("text").alias("length")).alias("row"), "text", F.lit(0).alias("group"))
    return add_up(rows, [(byte_strings, table)], lower=False).select(
        "row.row", (F.col("difference") / (F.col("row.length") + 1)).alias("difference"))


def best_cutoff(differences: DataFrame) -> float | None:
    """Out of rows (row.verdict, difference); None without URLs of both kinds."""
    step = F.floor(F.col("difference") * STEPS).cast("int")
    counts = (differences.groupBy(F.greatest(F.lit(-10 * STEPS), F.least(F.lit(10 * STEPS), step)).alias("step"))
              .agg(F.count_if(F.col("row.verdict") == ALLOW).alias("allowed"), F.count_if(F.col("row.verdict") == BLOCK).alias("blocked"))
              .orderBy("step").collect())  # 20 * STEPS rows at most
    allowed, blocked = (np.array([r[c] for r in counts], float) for c in ("allowed", "blocked"))
    if not allowed.sum() or not blocked.sum():
        return None
    right = np.cumsum(blocked) / blocked.sum() + 1 - np.cumsum(allowed) / allowed.sum()
    best = int(np.argmax(right))  # the cutoff stands halfway to the next URL
    return (counts[best]["step"] + 1 + counts[min(best + 1, len(counts) - 1)]["step"]) / 2 / STEPS


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Every row of ``pages`` as struct ``row``, with host, path, rule (or null), difference and verdict."""
    split = pages.select(F.struct("*").alias("row"), F.translate(url_part(F.col(url), 1), ascii_uppercase, ascii_lowercase).alias("host"),
                         url_part(F.col(url), 2).alias("path"))
    judged = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    text = F.concat("host", "path")
    tested = F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0
    scored = keep(compare_likelihoods(judged.select(
        F.struct("*", tested.alias("tested")).alias("row"), text.alias("text"), F.when(~tested, F.col("match.verdict")).alias("trained"))), "url-scores")
    cutoff = best_cutoff(scored.where("row.tested and row.match is not null").select(F.struct("row.match.verdict").alias("row"), "difference"))
    unruled = (F.when((F.concat("row.host", "row.path") != "") & (F.col("difference") < cutoff), BLOCK).otherwise(ALLOW)
               if cutoff is not None else F.lit(ALLOW))
    return scored.select("row.row", "row.host", "row.path", F.col("row.match.rule").alias("rule"), "difference",
                         F.coalesce("row.match.verdict", unruled).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to allow or block the URL of every page, and by which rule."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict", "difference")
