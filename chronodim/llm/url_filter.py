"""URL filter: explicit host rules first, then a classifier on character n-grams.

A rule names a host with all its subdomains and the beginning of the path; of
the rules that fit a URL the longest decides.  Every other URL is judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs.  Everything runs as DataFrame expressions.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z in lower case; the path reaches from there to ``?``, ``#`` or the end.
A null URL, or one without ``://``, has an empty host and path; no rule fits it
and the classifier sees only its intercept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.labelled_urls import ORDINARY, UNWANTED

# Wide enough that n-grams of the two labels rarely share a slot.
FEATURES = 1 << 18


def starter_urls(spark: SparkSession) -> DataFrame:
    """The small table of ``labelled_urls`` (``url``, ``unwanted`` 0 or 1).

    Pass a table of your own labels to ``train`` where you have one.
    """
    rows = [(url, label) for table, label in ((UNWANTED, 1.0), (ORDINARY, 0.0)) for url in table.split()]
    return spark.createDataFrame(rows, "url string, unwanted double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, such as ``example.net/en/``, and its verdict; null if none fits.

    ``rules`` are (rule, verdict) pairs; a rule without ``/`` fits every path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of three to five characters, marked by the part of the URL they come from."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n))))

    return F.flatten(F.array(*[of_size(n) for n in (3, 4, 5)]))


def _features(urls: DataFrame, url_column: str) -> DataFrame:
    host, path = host_and_path(F.col(url_column))
    grams = F.concat(_grams(host, "h"), _grams(path, "p"))
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features").transform(urls.withColumn("_grams", grams))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of ``url`` and ``unwanted``."""
    return LogisticRegression(featuresCol="_features", labelCol="unwanted", probabilityCol="_chance",
                              rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.01,
                              maxIter=40).fit(_features(labelled, "url"))


def judge(urls: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = (),
          url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (the classifier's chance).

    Columns of ``urls`` with these names are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    chance = F.element_at(vector_to_array("_chance"), 2)
    return (model.transform(_features(urls, url_column)).withColumn("unwanted", chance)
            .withColumns({"host": host, "path": path})
            .withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")))
            .drop("_grams", "_features", "_raw", "_chance", "_prediction"))
