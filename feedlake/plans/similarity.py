"""Near-duplicate statement shapes by MinHash with banding, verified exactly.

Each distinct fingerprint gets a MinHash signature of its word 3-shingles;
signatures are cut into bands, and fingerprints sharing a band bucket become
candidate pairs.  Candidates are then checked with the Jaccard index of their
shingles, told apart by 64-bit hashes, so every listed pair truly reaches the
threshold and carries its exact similarity.  With 12 bands of 4 rows a pair of similarity 0.9 is
missed with probability below 1e-5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.history_reports import fingerprinted
from feedlake.session import fresh_dir
from feedlake.sinks.tables import write_parquet

BANDS, ROWS = 12, 4
BLOCK = 1024  # members of one bucket that are compared with as many others in one place
COMPARISONS = 2_000_000  # by one task, about


def shingles(text) -> F.Column:
    """Sequences of three consecutive space-separated words; the whole text if fewer words."""
    words = F.split(text, " ")
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.array_join(F.slice(words, i + 1, 3), " "))
    return F.array_distinct(F.when(n < 3, F.array(text)).otherwise(grams))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, for steps that read it several times."""
    path = fresh_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_duplicate_pairs(items: DataFrame, col: str, threshold: float = 0.7) -> DataFrame:
    """Pairs (a < b) of distinct items whose shingle Jaccard index is at least ``threshold``.

    Each item carries its band keys and the hashes of its shingles along, so a
    pair is checked where it is found, in the first band that both share.
    Large buckets are cut into blocks, and every two blocks meet in a place of
    their own, so that the pairs of one bucket spread over many tasks.
    """
    spark = items.sparkSession
    cores = spark.sparkContext.defaultParallelism
    texts = items.select(F.col(col).alias("item")).where(F.col("item").isNotNull()).distinct().repartition(cores, "item")
    grams = texts.select("item", shingles(F.col("item")).alias("grams"))
    hashed = grams.select("item", F.transform("grams", lambda s: F.xxhash64(s)).alias("sh"), F.explode("grams").alias("gram"))
    signed = hashed.groupBy("item", "sh").agg(*[F.min(F.xxhash64("gram", F.lit(i))).alias(f"min_{i}") for i in range(BANDS * ROWS)])
    keys = [F.xxhash64(F.array(*[f"min_{b * ROWS + r}" for r in range(ROWS)])) for b in range(BANDS)]
    sets = _stored(signed.select("item", "sh", F.array(*keys).alias("keys")), "shingle-sets")
    shared = _stored(sets.select(F.posexplode("keys").alias("band", "key")).groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"),
                     "shared-bands")
    comparisons = shared.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    tasks = max(cores, int(comparisons / COMPARISONS))

    last = F.floor((F.col("n") - 1) / BLOCK)
    placed = sets.select("*", F.posexplode("keys").alias("band", "key")).join(shared, ["band", "key"]).select(
        "band", "key", "item", "sh", "keys", last.alias("last"), F.pmod(F.xxhash64("item"), last + 1).alias("block"))
    place = ["band", "key", "low", "high"]
    a = placed.select("*", F.col("block").alias("low"), F.explode(F.sequence("block", "last")).alias("high")).repartition(tasks, *place).alias("a")
    b = placed.select("*", F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high")).repartition(tasks, *place).alias("b")
    once = (F.col("a.low") < F.col("a.high")) | (F.col("a.item") < F.col("b.item"))
    for i in range(BANDS - 1):
        once &= (F.col("a.band") <= i) | (F.col("a.keys")[i] != F.col("b.keys")[i])
    met = a.join(b.hint("merge"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in place] + [once])
    # Exploding one value keeps Spark from computing it again wherever it is used.
    common = F.explode(F.array(F.size(F.array_intersect("a.sh", "b.sh")))).alias("common")
    sizes = F.size("a.sh") + F.size("b.sh")
    counted = met.select(F.col("a.item").alias("x"), F.col("b.item").alias("y"), sizes.alias("sizes"), common)
    jaccard = F.col("common") / (F.col("sizes") - F.col("common"))
    return counted.where(jaccard >= threshold).select(F.least("x", "y").alias("fp_a"), F.greatest("x", "y").alias("fp_b"), jaccard.alias("jaccard"))


def statement_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of statement fingerprints that are nearly the same text."""
    return near_duplicate_pairs(fingerprinted(spark, data_dir), "fingerprint", threshold)
