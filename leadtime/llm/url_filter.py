"""Allowing and blocking of web pages by their address.

Rules on hosts and path prefixes come first.  Addresses without a rule are judged by a logistic
regression over hashed character sequences of host and path, fitted to a small labelled table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import lower_ascii, read_table

ALLOW, BLOCK = "allow", "block"

#: Rules as (host and path prefix, verdict); a host stands for its subdomains too.
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW),
         ("com/de/", BLOCK))

#: Invented hosts that show what to block: trade in pills, adult pages, gambling, link farms,
#: advertising trackers, stolen goods and fraud.
BLOCKED_HOSTS = (
    "cheap-pills.test", "www.pills-online.test", "best-viagra.test", "m.discount-pharmacy-rx.test", "cheap-meds.test",
    "adult-x.test", "www.adult-cams.test", "xxx-tube.test", "hot-porn.test", "blog.sex-dates.test", "m.adult-x-chat.test",
    "casino-bonus.test", "poker-slots.test", "www.casino-wins.test", "bet-jackpot.test", "free-bet-tips.test",
    "sports-bets.test", "blog.free-casino.test", "spam-farm.test", "link-farm.test", "www.spam-links.test",
    "m.spam-blog-farm.test", "free-warez.test", "torrent-cracks.test", "replica-watches.test", "win-prize.test",
    "secure-login-verify.test", "payday-loans-fast.test", "ads-server.test", "www.track-ads.test", "m.ads-tracker.test",
    "adclick-track.test")
#: Invented hosts of ordinary pages.
ALLOWED_HOSTS = (
    "gardening.test", "www.cityhistory.test", "blog.mountains.test", "science-news.test", "m.kitchen.test", "library.test",
    "www.university.test", "blog.tenant-rights.test", "weather.test", "docs.compiler.test", "museum.test",
    "www.train-times.test", "forum.cycling.test", "poems.test", "health-advice.test", "bakery.test", "www.observer.test",
    "blog.astronomy.test", "wildlife.test", "local-council.test", "chess.test", "stations.test", "recipes.test",
    "www.river-walks.test", "blog.woodwork.test", "school-board.test", "m.newsroom.test", "choir.test",
    "www.film-reviews.test", "docs.database.test", "birdwatching.test", "blog.grammar.test", "village-market.test",
    "www.football-club.test", "parenting.test", "m.maps.test", "volcano-research.test", "pottery.test",
    "www.old-photographs.test", "blog.beekeeping.test", "insurance-guide.test", "orchestra.test", "m.hiking.test",
    "www.translation.test", "farmers-union.test", "painting.test")
#: Paths found on either kind of host, and paths that give away a page on an ordinary one.
COMMON_PATHS = ("/", "/en/12", "/de/845.html", "/fr/31/", "/es/7", "/about", "/news/2019/report")
BLOCKED_PATHS = ("/buy/cheap-pills", "/casino/free-spins", "/adult/xxx-videos", "/warez/crack-serial")


def labelled_urls() -> list[tuple[str, float]]:
    """Addresses with 1 for those to block: every host with every path."""
    return ([(f"http://{host}{path}", 1.0) for host in BLOCKED_HOSTS for path in COMMON_PATHS + BLOCKED_PATHS]
            + [(f"http://{host}{path}", float(path in BLOCKED_PATHS)) for host in ALLOWED_HOSTS
               for path in COMMON_PATHS + BLOCKED_PATHS])


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null; of equally long ones the one with the longer host."""
    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return (((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path))
    ordered = sorted(rules, key=lambda rule: (-len(rule), -rule.find("/")))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def url_grams(host: Column, path: Column) -> Column:
    """Character sequences of three to five of each part; digits count as one character."""
    def grams(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    parts = ((F.concat(F.lit("."), host, F.lit(".")), "h"), (F.regexp_replace(path, "[0-9]+", "0"), "p"))
    return F.concat(*[grams(text, mark, n) for text, mark in parts for n in (3, 4, 5)])


def _features(urls: DataFrame) -> DataFrame:
    host, path = split_url(F.col("url"))
    split = urls.withColumn("host", host).withColumn("path", path)
    return HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features").transform(
        split.withColumn("grams", url_grams(F.col("host"), F.col("path"))))


def fit_url_model(spark: SparkSession, labelled: Sequence[tuple[str, float]] | None = None) -> LogisticRegressionModel:
    """Logistic regression on a labelled table small enough for the driver."""
    urls = spark.createDataFrame(labelled or labelled_urls(), "url string, label double").coalesce(1)
    return LogisticRegression(regParam=0.01, maxIter=50).fit(_features(urls))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel,
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``."""
    verdicts = dict(rules)
    scored = (model.transform(_features(pages.select("page_id", "url")))
              .withColumn("block_score", vector_to_array("probability")[1])
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(verdicts))))
    blocks = F.when(F.col("rule").isNull(), F.col("block_score") >= 0.5).otherwise(
        F.col("rule").isin([rule for rule, verdict in rules if verdict == BLOCK]))
    return scored.select("page_id", "host", "path", "rule", F.when(blocks, BLOCK).otherwise(ALLOW).alias("verdict"),
                         "block_score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page of the ``pages`` table, by its address."""
    return judge_urls(read_table(spark, folder, "pages"), fit_url_model(spark))
