"""How likely each CVE is to be listed in the exploited catalogue, learned from the other CVEs.

The estimate starts from the share of all CVEs that are listed. Four factors follow: the full points of the
severity, the exact severity, the vendor and the year of publication. Each is how much more or less often such
CVEs are listed than the factors before it suggest, drawn towards 1 where little is known.

CVEs are dealt into folds by their id, and each fold is scored by a model of all the others, so a CVE's
own entry never reaches its own score. What is learned are sums over groups of like CVEs; scoring joins
them back, however many CVEs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.session import checkpoint_root

FOLDS = 10
#: Listed CVEs' worth of evidence that each factor has to outweigh.
CAUTION = 20.0
TRAITS = {"points": "floor(severity)", "severity": "severity", "vendor": "vendor", "year": "year(publish_date)"}


def _fold(cve_id: Column) -> Column:
    return F.pmod(F.xxhash64(cve_id), F.lit(FOLDS)).cast("int")


def _traits(vulns: DataFrame, *others: str) -> DataFrame:
    """The fold of each CVE and the traits it is judged by, as text; unknown ones are empty."""
    return vulns.select(*others, _fold(F.col("cve_id")).alias("fold"), *(
        F.coalesce(F.expr(value).cast("string"), F.lit("")).alias(f"of_{name}") for name, value in TRAITS.items()))


def with_listed(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """Add ``listed``: whether the catalogue has the id, with or without a date."""
    ids = exploited.select("cve_id").distinct().withColumn("listed", F.lit(True))
    return vulns.join(ids, "cve_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def learn(labelled: DataFrame) -> DataFrame:
    """Factors by the ``fold`` they are for, ``trait`` and ``value``, from CVEs with ``listed``.

    The row without a trait holds the share of CVEs that are listed.
    """
    checkpoint_root(labelled.sparkSession)
    columns = [f"of_{name}" for name in TRAITS]
    groups = _traits(labelled, "listed").groupBy("fold", *columns).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("listed").alias("listed"))
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda fold: fold != F.col("fold"))
    # like CVEs of all other folds, as each fold's model sees them
    seen = groups.withColumn("fold", F.explode(others)).groupBy("fold", *columns).agg(
        F.sum("n").alias("n"), F.sum("listed").alias("listed")).checkpoint()
    share = seen.groupBy("fold").agg((F.sum("listed") / F.sum("n")).alias("factor"))
    factors = share.select("fold", F.lit(None).cast("string").alias("trait"), F.lit(None).cast("string").alias("value"), "factor")
    expected = seen.join(share, "fold").withColumn("expected", F.col("n") * F.col("factor")).drop("factor")
    for name, column in zip(TRAITS, columns):
        found = expected.groupBy("fold", column).agg(
            ((F.sum("listed") + CAUTION) / (F.sum("expected") + CAUTION)).alias("factor"))
        factors = factors.unionByName(found.select("fold", F.lit(name).alias("trait"), F.col(column).alias("value"), "factor"))
        expected = expected.join(found, ["fold", column]).withColumn(
            "expected", F.col("expected") * F.col("factor")).drop("factor")
    return factors


def score(vulns: DataFrame, factors: DataFrame, *others: str) -> DataFrame:
    """Each CVE's ``likelihood`` from 0 to 1 under learned factors, with its id and the columns ``others``.

    Values never seen before change nothing. Where nothing could be learned, the likelihood is 0.
    """
    rows = _traits(vulns, "cve_id", *others).join(
        factors.where("trait IS NULL").select("fold", F.col("factor").alias("likelihood")), "fold", "left")
    for name in TRAITS:
        own = factors.where(F.col("trait") == name).select("fold", F.col("value").alias(f"of_{name}"), "factor")
        rows = rows.join(own, ["fold", f"of_{name}"], "left").withColumn(
            "likelihood", F.col("likelihood") * F.coalesce("factor", F.lit(1.0))).drop("factor")
    return rows.select("cve_id", *others, F.least(F.coalesce("likelihood", F.lit(0.0)), F.lit(1.0)).alias("likelihood"))
