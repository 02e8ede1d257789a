"""Mixes sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to its target
weight.  Each document draws its number of copies from a Poisson distribution with that
mean, by inverting the distribution at a hash of its id and text, so a rerun or a lost task
draws the same.  The copies are spread over all partitions in random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None, power: float) -> DataFrame:
    """Per source its mean repetition ``rate``, and the Poisson distribution's running sums.

    The mix is as large as the input.  Without ``weights``, a source weighs its size to
    the ``power``; with them, sources that they leave out get none.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("bytes"))
    sizes = checkpoint(sizes.where(F.col("bytes") > 0))
    if weights is None:
        weight = F.pow("bytes", F.lit(power))
    else:
        given = [F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(float(w))) for k, w in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(total["bytes"] or 0.0) / F.col("bytes")
    most = (F.col("rate") + 10 * F.sqrt("rate") + 30).cast("int")
    # Each probability is the one before times rate / k; logarithms keep high rates from vanishing.
    first = F.struct((-F.col("rate")).alias("log_p"), F.array(F.exp(-F.col("rate"))).alias("sums"))
    sums = F.aggregate(
        F.sequence(F.lit(1), most), first,
        lambda a, k: F.struct(
            (a["log_p"] + F.log(F.col("rate") / k)).alias("log_p"),
            F.array_append(a["sums"], F.element_at(a["sums"], -1) + F.exp(a["log_p"] + F.log(F.col("rate") / k))).alias("sums"),
        ),
        lambda a: a["sums"],
    )
    return weighed.withColumn("rate", rate).select("source", "rate", F.when(F.col("rate") > 0, sums).alias("sums"))


def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.7, seed: int = 17
) -> DataFrame:
    """The documents' rows with a column ``copy`` (1, 2, ...), once per drawn copy, globally shuffled.

    Expected shares of the text follow the weights.  Documents without text weigh
    nothing; a source that has no text at all is left out.  A null source is a source of its own.  Repeated
    rows draw alike.  A column of the input named ``copy`` is replaced.
    """
    rates = checkpoint(source_rates(documents, weights, power)).withColumnsRenamed({"source": "_source", "sums": "_sums"})
    own = [c for c in documents.columns if c != "copy"]
    joined = documents.select(own).join(rates.drop("rate"), F.col("source").eqNullSafe(F.col("_source")))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / float(1 << 53)
    copies = F.size(F.filter("_sums", lambda s: s <= draw))
    drawn = joined.withColumn("_copies", F.when(F.col("_sums").isNull(), 0).otherwise(copies)).where(F.col("_copies") > 0)
    spread = drawn.select(*own, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    place = F.xxhash64("doc_id", "text", "copy", F.lit(seed + 1))
    return spread.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
