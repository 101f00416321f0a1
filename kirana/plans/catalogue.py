"""Catalogue entries whose names are so alike that they may be the same product.

Two names are compared only if they agree in one of several short digests of
their pieces (min-wise hashes, in bands), which similar names do with high
probability and others rarely. Every pair found that way is compared exactly where
it meets first. What that takes travels with the digests, so pairs, which can be far
more than products, are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.sources.tables import Tables

LEAST_SIMILARITY = 0.5
#: At a similarity of one half, 24 bands of three hashes find 96 of 100 pairs.
BANDS, HASHES = 24, 3
PRIME = 2**31 - 1
#: Products of one name that are compared as one entry, about.
TOGETHER = 100


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters; a shorter name is one piece, an empty one has none."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1))), lambda i: F.substring(name, i, F.lit(3)))
    return F.when(F.length(name) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def piece_code(piece: Column) -> Column:
    """A number for one to three characters, different for each: 21 bits a character."""
    code = lambda k: (F.ascii(F.substring(piece, k, 1)) + (F.length(piece) >= k).cast("int")).cast("long")
    return code(1) * 2**42 + code(2) * 2**21 + code(3)


def piece_bits(numbers: Column, half: int) -> Column:
    """64 bits for the pieces with even (half 0) or odd (half 1) numbers; a bit that only one name has is a piece the other lacks."""
    bit = lambda x: F.call_function("shiftleft", (x % 2 == half).cast("long"), (F.floor(x / 2) % 64).cast("int"))
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))


def band_digests(numbers: Column) -> Column:
    """One digest per band: a hash of the least values of its hash functions over all pieces' numbers."""
    least = lambda k: F.array_min(F.transform(numbers, lambda x: (x * (2 * k + 1) * 48_271 + k * 69_621) % PRIME * 16_807 % PRIME))
    return F.array(*[F.xxhash64(F.lit(band), *[least(band * HASHES + i) for i in range(HASHES)]) for band in range(BANDS)])


def similar_names(products: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``product_a, product_b, similarity`` for products whose names share at least ``least`` of their pieces.

    Case and white space don't matter. Equal names are compared once for many of their
    products and always found.
    """
    name = F.lower(F.trim(F.regexp_replace(F.coalesce("product_name", F.lit("")), r"(?U)\s+", " ")))
    named = products.select("product_id", name.alias("name")).where("name <> ''")
    lots = F.ceil(F.col("n") / TOGETHER)
    entries = (named.join(named.groupBy("name").agg(F.count("*").alias("n")), "name")
               .groupBy("name", F.pmod(F.xxhash64("product_id"), lots).alias("lot")).agg(F.collect_list("product_id").alias("ids"))
               .select(F.xxhash64("name", "lot").alias("of"), "ids", name_pieces(F.col("name")).alias("pieces"))
               .withColumn("numbers", F.transform("pieces", lambda p: F.pmod(F.xxhash64(p), F.lit(PRIME)))))
    entries = materialize(entries.select("of", "ids", F.transform("pieces", piece_code).alias("pieces"),
                                         *(piece_bits(F.col("numbers"), half).alias(f"bits{half}") for half in (0, 1)), band_digests(F.col("numbers")).alias("digests")))
    banded = (entries.select("of", "ids", "pieces", "bits0", "bits1", F.transform("digests", lambda d: F.hash(d)).alias("short"), F.posexplode("digests").alias("band", "digest"))
              .select("of", "ids", "pieces", "bits0", "bits1", F.slice("short", F.lit(1), F.col("band")).alias("earlier"), "digest"))
    a, b = (banded.toDF(f"of_{x}", f"ids_{x}", f"pieces_{x}", f"bits0_{x}", f"bits1_{x}", f"earlier_{x}", "digest") for x in "ab")
    shared, both = F.size(F.array_intersect("pieces_a", "pieces_b")), F.size("pieces_a") + F.size("pieces_b")
    lacks = lambda x, y: sum(F.bit_count(F.col(f"bits{half}_{x}").bitwiseAND(F.bitwise_not(f"bits{half}_{y}"))) for half in (0, 1))
    most = F.least(F.size("pieces_a") - lacks("a", "b"), F.size("pieces_b") - lacks("b", "a"))
    # Most names that meet are told apart by the bits alone.
    alike = (a.join(b.hint("merge"), "digest")
             .where((F.col("of_a") <= F.col("of_b")) & (most / (both - most) >= least)
                    & (shared / (both - shared) >= least) & ~F.arrays_overlap("earlier_a", "earlier_b"))
             .select((F.col("of_a") == F.col("of_b")).alias("same"), "ids_a", "ids_b", (shared / (both - shared)).alias("similarity")))
    pairs = (alike.select("same", F.explode("ids_a").alias("a"), "ids_b", "similarity")
             .select("same", "a", F.explode("ids_b").alias("b"), "similarity").where("not same or a < b"))
    return pairs.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"), "similarity")


def duplicate_catalogue_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of catalogue entries to check and merge."""
    return similar_names(Tables(spark, source_dir).products)
