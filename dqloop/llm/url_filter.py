"""Judges urls by rules on host and path, and the rest by a trained model.

The model is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Made-up urls of sites to block, and of ordinary ones, to start from.
BLOCKED_URLS = """
http://cheap-pills.example/en/order http://www.best-pills-online.example/buy https://pills-discount.example/en/12
https://spam-farm.example/en/77 http://link-farm.example/de/links https://seo-farm.example/page/3
http://free-casino-bonus.example/play https://casino-online.example/en/slots http://www.poker-jackpot.example/join
https://adult-dating.example/en/1 http://hot-adult-cams.example/live https://xxx-videos.example/watch
http://free-money-now.example/win https://win-prize-now.example/claim http://cheap-loans-fast.example/apply
https://replica-watches-sale.example/shop http://buy-followers-cheap.example/en https://crack-download.example/keygen
http://torrent-warez.example/free https://click-here-free.example/go http://cheap-viagra.example/fr/176
https://spam-offers.example/de/9 http://online-betting-tips.example/es/4 https://miracle-diet-pills.example/en/3
""".split()
ORDINARY_URLS = """
https://blog.garden.example/en/3 https://www.citylibrary.example/fr/catalogue https://news.harbour.example/de/825
http://www.university.example/en/physics https://m.recipes.example/es/474.html https://museum.example/en/visit
https://docs.software.example/en/guide http://weather.example/fr/414 https://www.railway.example/de/timetable
https://blog.mountains.example/en/671 http://forum.carpentry.example/en/450 https://history.example/es/978
https://health.example/en/nutrition http://www.school.example/fr/planning https://www.theatre.example/en/148.html
https://m.astronomy.example/de/25 http://music.example/en/scores https://blog.travel.example/es/575
https://www.townhall.example/fr/65.html http://science.example/en/685 https://bakery.example/de/853
https://www.football.example/en/results http://birds.example/en/618 https://blog.painting.example/es/797
""".split()


def host(url: Column | str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column | str) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all subdomains where the path starts with its path.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*(
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in longest_first
    ), F.lit(None).cast("struct<rule:string,verdict:string>"))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; the host's are marked, so that the two count apart."""

    def of(text: Column, n: int, mark: str) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    host, path = F.concat(F.lit("^"), host, F.lit("$")), F.concat(path, F.lit("$"))
    return F.concat(*(of(host, n, "h:") for n in GRAMS), *(of(path, n, "p:") for n in GRAMS))


def _features(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    return HashingTF(binary=True, numFeatures=FEATURES, inputCol="_grams", outputCol="_features").transform(
        urls.withColumn("_grams", grams(host, path))
    )


def labelled_urls(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ORDINARY_URLS], "url string, label double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the model to ``url`` and ``label`` (1 to block, 0 to allow)."""
    rows = _features(labelled, host("url"), path("url")).select("_features", "label")
    return LogisticRegression(featuresCol="_features", regParam=0.02, maxIter=60).fit(rows)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: LogisticRegressionModel) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to rows with a ``url``.

    Columns of these names are replaced.  The rule's verdict counts where one
    fits, else the model's.  A null url has an empty host and path, which the
    model judges like any other.
    """
    new = ["host", "path", "rule", "verdict", "block_probability"]
    rows = pages.drop(*new).withColumns({"host": host("url"), "path": path("url")})
    model.setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
    scored = model.transform(_features(rows, F.col("host"), F.col("path")))
    scored = scored.withColumns({
        "_rule": matching_rule(F.col("host"), F.col("path"), rules), "block_probability": vector_to_array("_probability")[1],
    })
    judged = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", judged)}).select(
        *(F.col(f"`{c}`") for c in pages.columns if c not in new), *new
    )
