"""Allow or block web pages by their address: rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import lower_ascii, saved

# Host and path of each rule, with its verdict. A rule covers its host and all subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Invented addresses of the kinds that crawls keep and drop, to start from; replace them by your own.
BLOCKED_URLS = """
http://casino-royal.example/slots http://www.online-casino.example/win http://win-big.example/jackpot
http://poker-bets.example/en/1 http://free-bets.example/today http://sport-betting.example/odds http://lucky-win.example/en/
http://cheap-pills.example/order http://best-pills.example/en/2 http://pharma-cheap.example/pills http://cheap-watches.example/buy
http://adult-video.example/en/3 http://www.adult-dating.example/ http://xxx-adult.example/free http://porn-tube.example/xxx
http://spam-mail.example/list http://link-farm.example/spam http://content-farm.example/en/4 http://seo-spam.example/farm
http://ads-server.example/click http://track-user.example/ads http://m.ads-click.example/track http://tracker-ads.example/pixel
http://free-gift.example/prize http://free-money.example/now http://get-rich.example/win-cash http://payday-loan.example/cheap
"""
ALLOWED_URLS = """
http://www.city-library.example/en/5 http://news.daily.example/en/2024/report http://museum.example/de/ausstellung
http://blog.gardening.example/en/roses http://open-data.example/fr/statistiques http://university.example/research/physics
http://m.weather.example/es/tiempo http://docs.compiler.example/manual.html http://cooking.example/fr/recettes/12
http://www.history-notes.example/en/99 http://maps.example/en/4711.html http://music-school.example/de/unterricht
http://wiki.astronomy.example/en/moon http://forum.cycling.example/en/repair http://www.hospital.example/es/consultas
http://m.therapy.example/en/77 http://blog.thermal.example/fr/321 http://theatre.example/en/programme http://thistle.example/de/8
http://parliament.example/fr/lois http://school.example/es/lectura http://blog.painting.example/de/farben http://trains.example/en/
http://www.nation.example/en/803 http://station.example/en/2034.html http://m.thunder.example/es/61 http://thread.example/fr/5
http://poems.example/es/9 http://birds.example/en/1777/ http://chess-club.example/en/rules http://rivers.example/de/1204
"""
MAX_LABELLED = 10_000
N_FEATURES = 1 << 14


def url_host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits.

    The rules become one expression, so they should stay a list that people
    maintain, of hundreds and not of millions.
    """
    rule = verdict = F.lit(None).cast("string")
    for judged, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(judged)).otherwise(verdict)
    return rule, verdict


def address_grams(host: Column, path: Column, size: int = 3) -> Column:
    """All runs of ``size`` characters of the host and of the path, told apart by a prefix."""
    grams = lambda text, mark: F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)), lambda g: F.concat(F.lit(mark), g)
    )
    return F.concat(grams(F.concat(F.lit("^"), host, F.lit("$")), "h"), grams(F.concat(path, F.lit("$")), "p"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses above as a table: ``url, verdict``."""
    rows = [(url, "block") for url in BLOCKED_URLS.split()] + [(url, "allow") for url in ALLOWED_URLS.split()]
    return spark.createDataFrame(rows, "url string, verdict string")


def filter_urls(pages: DataFrame, rules=RULES, labelled: DataFrame | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): ``page_id, host, path, rule, verdict``.

    A null url, or one without ``://``, has an empty host and path. The longest
    fitting rule decides; otherwise the model does. ``labelled`` (url, verdict)
    trains it, by default the addresses above; of a longer table ``max_labelled``
    distinct ones are used, picked by hash. With labels of one kind only, that
    verdict holds for the rest; without any, the rest is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    labelled = labelled_urls(pages.sparkSession) if labelled is None else labelled
    known = labelled.select(host.alias("host"), path.alias("path"), F.col("verdict").alias("known"))
    known = known.filter(F.col("known").isin("allow", "block")).distinct()
    known = saved(known.orderBy(F.xxhash64("host", "path"), "host", "path", "known").limit(max_labelled), "labelled-urls")
    kinds = sorted(r[0] for r in known.select("known").distinct().collect())
    if len(kinds) < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit((kinds or ["allow"])[0])).alias("verdict"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True)
    grams = address_grams(F.col("host"), F.col("path")).alias("grams")
    blocked = (F.col("known") == "block").cast("double").alias("label")
    model = LogisticRegression(maxIter=30, regParam=0.01).fit(hashing.transform(known.select(grams, blocked)))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    scored = model.transform(hashing.transform(judged.withColumn("grams", address_grams(F.col("host"), F.col("path")))))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the address of every page."""
    return filter_urls(table(spark, folder, "pages"))
