"""Find test passages in training texts with a positional inverted index.

The index stores where each word of the test passages stands in the training texts; other words can
never match, so they are not stored. A passage is looked up by its rarest words first: each of their
places says where the passage would begin, and only beginnings on which the two rarest agree are held
against the places of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import free_name, small_side, store

# ASCII characters that are neither letters nor digits separate words; all others belong to them.
_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in their own case; none for null."""
    inner = F.btrim(text, F.lit(_BETWEEN))
    return F.when(F.octet_length(inner) > 0, F.split(inner, _GAP, -1)).otherwise(F.array().cast("array<string>"))


def folded(word: Column) -> Column:
    """A word with A to Z in lower case. ``lower`` also changes other letters, so it serves plain ASCII only."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def phrases_of(items: DataFrame, key: str, text: str, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """The windows of ``size`` words of all items, as (phrase, offset, word) and (phrase, item).

    An item of fewer words is one window; one without words has none. Equal windows share a phrase.
    """
    spoken = items.select(
        F.col(key).alias("item"), F.transform(words(F.col(text)), folded).alias("words")
    ).filter(F.size("words") > 0)
    last = F.greatest(F.size("words") - size, F.lit(0))
    windows = spoken.select(
        "item",
        F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, size))).alias("words"),
    )
    phrases = store(windows.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    members = windows.join(phrases, "words").select("phrase", "item").distinct()
    return phrases.select("phrase", F.posexplode("words").alias("offset", "word")), members


def row_mark(key: str, text: str) -> Column:
    """What tells rows apart, null and repeated keys included: the key beside a 64-bit hash of key and text."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(key, text).alias("hash"))


def build_index(docs: DataFrame, key: str, text: str, vocabulary: DataFrame) -> DataFrame:
    """Store the places (row, term, place) at which the words of ``vocabulary`` (word, term) stand in ``docs``."""
    found = docs.select(row_mark(key, text).alias("row"), F.posexplode(words(F.col(text))).alias("place", "word"))
    placed = found.withColumn("word", folded(F.col("word"))).join(small_side(vocabulary), "word")
    return store(placed.select("row", "term", "place"), "postings")


def find_phrases(index: DataFrame, terms: DataFrame, slop: int = 0) -> DataFrame:
    """Where each phrase of ``terms`` (phrase, offset, term) occurs: (row, phrase, start, length, exact).

    ``exact`` occurrences have every word in its place. With ``slop``, an occurrence may also have each
    word up to so many places from where the rarest word puts it.
    """
    counts = store(index.groupBy("term").agg(F.count(F.lit(1)).alias("times")), "term_counts")
    lengths = terms.groupBy("phrase").agg(F.count(F.lit(1)).alias("length"))
    # A phrase with a word that no text has drops out by its length.
    by_rarity = Window.partitionBy("phrase").orderBy("times", "offset")
    # Many windows hold the same frequent words, so the counts go to the windows where they can.
    ranked = terms.join(small_side(counts), "term").join(lengths, "phrase").withColumn("rarity", F.row_number().over(by_rarity))
    ranked = ranked.withColumn(
        "present", F.count(F.lit(1)).over(Window.partitionBy("phrase"))
    ).filter("present = length")
    ranked = store(ranked.select("phrase", "offset", "term", "length", "rarity"), "ranked_terms")

    anchors = ranked.filter(F.col("rarity") <= (1 if slop else 2))
    begun = index.join(small_side(anchors), "term").withColumn("start", F.col("place") - F.col("offset"))
    agreed = begun.groupBy("row", "phrase", "start").agg(
        F.count(F.lit(1)).alias("words"), F.first("length").alias("length")
    )
    candidates = store(
        agreed.filter(F.col("words") >= (1 if slop else F.least("length", F.lit(2)))).drop("words"), "candidates"
    )

    expected = candidates.join(small_side(ranked.select("phrase", "offset", "term")), "phrase").withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    )
    expected = expected.withColumn("place", F.col("start") + F.col("offset") + F.col("shift"))
    nearby = index.join(small_side(candidates.select("row").distinct()), "row", "left_semi")
    seen = expected.join(nearby, ["row", "term", "place"]).groupBy("row", "phrase", "start", "length")
    seen = seen.agg(
        F.count_distinct("offset").alias("near"),
        F.count_distinct(F.when(F.col("shift") == 0, F.col("offset"))).alias("right"),
    )
    whole = seen.filter("near = length")
    return whole.select(
        "row",
        "phrase",
        "start",
        F.col("length").cast("int").alias("length"),
        (F.col("right") == F.col("length")).alias("exact"),
    )


def _occurrences(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, size: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Where windows of items occur in ``docs``, and the items of each window."""
    phrases, members = phrases_of(items, item_key, item_text, size)
    vocabulary = store(
        phrases.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary"
    )
    index = build_index(docs, key, text, vocabulary)
    terms = phrases.join(vocabulary, "word").select("phrase", "offset", "term")
    return store(find_phrases(index, terms, slop), "occurrences"), members


def drop_contaminated(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, size: int = 10
) -> DataFrame:
    """``docs`` with all columns, without the rows in which a window of ``size`` consecutive item words occurs."""
    found, _ = _occurrences(docs, key, text, items, item_key, item_text, size, 0)
    mark = free_name(docs, "mark")
    hit = small_side(found.select(F.col("row").alias(mark)).distinct())
    return docs.withColumn(mark, row_mark(key, text)).join(hit, mark, "left_anti").select(docs.columns)


def find_test_passages(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, size: int = 10, slop: int = 0
) -> DataFrame:
    """For each row of ``docs``: (key, row, n_words, n_hit, items, contaminated).

    A word is hit if it lies in an occurrence of a window of ``size`` consecutive item words; ``items``
    lists the keys of the items with such windows as sorted texts, without null keys. Words are compared
    with A to Z in lower case. Null and empty texts have no words; repeated rows all get their result;
    without items nothing is hit. ``slop`` also counts windows whose words stand nearly in place.
    """
    found, members = _occurrences(docs, key, text, items, item_key, item_text, size, slop)

    # Windows overlap, so a window adds the words behind the furthest end before it.
    stop = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    added = found.withColumn(
        "new", F.greatest(F.lit(0), stop - F.greatest("start", F.coalesce(F.max(stop).over(before), F.lit(0))))
    )
    hits = added.groupBy("row").agg(F.sum("new").alias("n_hit"))
    named = found.select("row", "phrase").distinct().join(small_side(members), "phrase")
    named = named.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    rows = docs.select(
        F.col(key).alias(key),
        row_mark(key, text).alias("row"),
        F.size(words(F.col(text))).cast("long").alias("n_words"),
    )
    return rows.join(hits.join(named, "row", "left"), "row", "left").select(
        key,
        "row",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
