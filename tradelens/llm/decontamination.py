"""Benchmark items that occur in training documents, in DataFrame operations only.

A document is looked at through windows as long as a benchmark item. Windows
and items get SimHash fingerprints. Those that are close are found over blocks
of their bits, among windows and items that have a rare shingle in common, and
each candidate is then compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.near_duplicates import keyed
from tradelens.llm.numbering import documents, read_documents
from tradelens.sources.sinks import write_and_reload

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
# Fingerprints of two word lists that reach the similarity differ in nine bits or
# fewer on average, and in more than this many less than once in a hundred thousand times.
RADIUS = 24
# Anchors sent to every task in one pass over the documents, about 50 MB.
PASS_ANCHORS = 1_000_000
# Words of a document that stay together while it is searched, besides an item's length on both sides.
CHUNK_WORDS = 512
BETWEEN_WORDS = r"[\s\p{Punct}]+"


def words(text: Column) -> Column:
    """Lower-case words; the first or last one is empty where the text starts or ends with a mark."""
    return F.split(F.lower(text), BETWEEN_WORDS)


def shingles(listed: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of five words, and shorter runs at the end."""
    return F.transform(listed, lambda word, at: F.xxhash64(
        word, *(F.get(listed, at + step) for step in range(1, size))))


def whole_shingles(listed: Column) -> Column:
    """Hashes of the five-word runs, or of the whole list if it is shorter. A repeated run has
    another value each time, so that set operations count repeats."""
    count = F.greatest(F.size(listed) - (SHINGLE_WORDS - 1), F.least(F.size(listed), F.lit(1)))
    runs = F.array_sort(F.slice(shingles(listed), F.lit(1), count))
    return F.transform(runs, lambda run, at: F.xxhash64(run, at - F.array_position(runs, run)))


def fingerprint(listed: Column) -> Column:
    """The SimHash of a word list: each bit is that of most words' hashes."""
    hashes = F.transform(listed, lambda word: F.xxhash64(word))
    powers = F.array(*(F.lit(1 << bit if bit < BITS - 1 else -1 << bit) for bit in range(BITS)))

    def set_in_most(bit: Column) -> Column:
        count = F.aggregate(hashes, F.lit(0), lambda total, value: total + F.getbit(value, bit).cast("int"))
        return 2 * count > F.size(hashes)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda found, bit:
                       found.bitwiseOR(F.when(set_in_most(bit), F.get(powers, bit)).otherwise(F.lit(0).cast("long"))))


def bit_blocks(value: Column, radius: int = RADIUS) -> Column:
    """The fingerprint in one block more than ``radius``: two that differ in no more bits
    than that have an equal block."""
    edges = [BITS * block // (radius + 1) for block in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << high - low) - 1))
                     for low, high in zip(edges, edges[1:], strict=False)))


def _items(benchmark: DataFrame) -> DataFrame:
    """Every item that has words with these, their number, fingerprint and shingles."""
    listed = benchmark.select("item_id", F.array_remove(words(F.col("text")), "").alias("words"))
    return (listed.where(F.size("words") > 0)
            .select("item_id", "words", F.size("words").alias("length"),
                    fingerprint(F.col("words")).alias("item_print"), whole_shingles(F.col("words")).alias("item_runs")))


def _anchors(items: DataFrame, similarity: float) -> DataFrame:
    """Item shingles of which every similar window has at least one, with their place in the item.

    A similar window lacks no more than a share of (1 - similarity) of an
    item's shingles, so one more than that number is enough. Those that
    fewest items have are taken, so a common phrase leads to few items.
    """
    count = F.greatest(F.col("length") - (SHINGLE_WORDS - 1), F.lit(1))
    runs = F.slice(shingles(F.col("words")), F.lit(1), count)
    placed = items.select("item_id", "length", "item_print", count.alias("count"), F.posexplode(runs).alias("place", "run"))
    held = placed.groupBy("run").agg(F.count("*").alias("held"))
    needed = F.floor((1 - similarity) * F.col("count") + 1e-9).cast("int") + 1
    rarest = F.array_sort(F.collect_set(F.struct("held", "run", "place")))
    return (placed.join(held, "run").groupBy("item_id", "length", "item_print", "count").agg(rarest.alias("runs"))
            .select("length", "item_print", F.explode(F.slice("runs", F.lit(1), needed)).alias("anchor"))
            .select("anchor.run", "anchor.place", "length", "item_print").distinct())


def _chunks(docs: DataFrame, longest: int, key: list[str]) -> DataFrame:
    """The documents' words in chunks that overlap by more than an item on both sides.

    ``own`` is the place in the chunk where its own words begin, ``first``
    their place in the document. Work on a chunk's words does not grow with
    the document's length.
    """
    step = max(CHUNK_WORDS, longest)
    listed = docs.select(*key, words(F.col("text")).alias("listed"))
    first = F.explode(F.sequence(F.lit(0), F.size("listed") - 1, F.lit(step)))
    begin = F.greatest(F.col("first") - longest, F.lit(0))
    return (listed.where(F.size("listed") > 0).select(*key, "listed", first.alias("first"))
            .select(*key, "first", (F.col("first") - begin).alias("own"), F.lit(step).alias("step"),
                    F.slice("listed", begin + 1, F.col("first") - begin + step + longest).alias("words")))


def _windows(docs: DataFrame, items: DataFrame, anchors: DataFrame, key: list[str]) -> DataFrame:
    """Item-sized windows of all documents around every anchor, with their words, anchors and the document's key.

    One pass over the documents finds all anchors, unless they are too many
    to be sent to every task at once.
    """
    anchors = anchors.select("run", "place", "length").distinct()
    passes = max(1, -(-anchors.count() // PASS_ANCHORS))
    longest, short = items.agg(F.coalesce(F.max("length"), F.lit(0)), F.collect_set(
        F.when(F.col("length") < SHINGLE_WORDS, F.col("length")))).first()
    # Items of fewer words than a shingle are looked up by runs of their own length.
    runs = [F.slice(shingles(F.col("words"), size), F.col("own") + 1, F.col("step")) for size in [SHINGLE_WORDS, *short]]
    count = F.least(F.col("step"), F.size("words") - F.col("own"))  # in each of the lists
    found = (_chunks(docs, longest, key)
             .select(*key, "first", "own", "words", count.alias("count"),
                     F.posexplode(F.concat(*runs) if short else runs[0]).alias("at", "run")))
    at = F.col("own") + (F.col("at") % F.col("count") if short else F.col("at"))  # the anchor's place in the chunk
    # The first window of a document stands for those that would begin before it.
    start = F.greatest(at - F.col("place"), F.lit(0))
    around = [found.join(F.broadcast(anchors.where(F.pmod("run", F.lit(passes)) == part)), "run")
              .select(*key, "run", (F.col("first") - F.col("own") + start).alias("start"), "length",
                      F.slice("words", start + 1, F.col("length")).alias("words"))
              for part in range(passes)]
    return (reduce(DataFrame.union, around).groupBy(*key, "start", "length")
            .agg(F.first("words").alias("words"), F.collect_set("run").alias("anchors")))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document and benchmark item where the document holds the item, or nearly so.

    Gives doc_id, item_id, the first word and number of words of the best
    window, and its similarity: the weighted Jaccard similarity of five-word
    shingles, each weighing as much as it occurs. Case and punctuation do not
    count. An item under five words is found where its words stand together.
    Null texts and items without words match nothing; rows that share an id
    count as one document.
    """
    return _leaks(documents(docs), benchmark, similarity, ["doc_id"])


def _leaks(docs: DataFrame, benchmark: DataFrame, similarity: float, key: list[str]) -> DataFrame:
    """What ``contaminated`` gives, for documents that the columns of ``key`` tell apart."""
    spark = docs.sparkSession
    items = write_and_reload(spark, _items(benchmark), "benchmark-items")
    anchors = write_and_reload(spark, _anchors(items, similarity), "benchmark-anchors")
    windows = _windows(docs, items, anchors, key).withColumn("print", fingerprint(F.col("words")))
    windows = write_and_reload(spark, windows, "benchmark-windows")
    # Many documents may share a passage, so each distinct fingerprint is looked up once.
    prints = (windows.select("length", "print", F.explode("anchors").alias("run")).distinct()
              .select("run", "length", "print", F.posexplode(bit_blocks(F.col("print"))).alias("block", "bits")))
    known = anchors.select("run", "length", "item_print",
                           F.posexplode(bit_blocks(F.col("item_print"))).alias("block", "bits")).distinct()
    near = (prints.join(known, ["run", "length", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("length", "print", "item_print").distinct())
    # Few rows can mean much work here, so they are dealt out to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (windows.drop("anchors").join(near, ["length", "print"])
                .join(items.drop("words"), ["length", "item_print"]).repartition(tasks)
                .withColumn("runs", whole_shingles(F.col("words")))
                .withColumn("common", F.size(F.array_intersect("runs", "item_runs")))
                .withColumn("similarity", F.col("common") / (F.size("runs") + F.size("item_runs") - F.col("common"))))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length"))
    return (compared.where(F.col("similarity") >= similarity)
            .groupBy(*key, "item_id").agg(best.alias("best"))
            .select(*key, "item_id", (-F.col("best.before")).alias("first_word"),
                    F.col("best.length").alias("n_words"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row goes by its own text, also where rows share an id or have none.
    """
    leaks = (_leaks(keyed(documents(docs)), benchmark, similarity, ["doc_id", "text_a", "text_b"])
             .select(F.col("doc_id").alias("_id"), F.col("text_a").alias("_a"), F.col("text_b").alias("_b")).distinct())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    same = (F.xxhash64(text) == F.col("_a")) & (F.xxhash64(F.lit(1), text) == F.col("_b")) & \
        F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(read_documents(spark, sf_dir), benchmark)
