"""Benchmark decontamination with a positional inverted index.

The index holds a posting (term, document, position) for every occurrence of a
benchmark word in the corpus; other words are never asked for. A document is
told apart by its id and text together, so ids may repeat or be null. Phrases are
looked up from their rarest words: the two rarest words of each window, by
their number of postings, must lie at the right distance in a document. What
passes is compared with the postings of all the other words of the item.

Everything is Spark's own expressions and joins. Words are runs of characters
other than ASCII marks and spaces, with A-Z taken as a-z, and are kept as
64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored

WINDOW_WORDS = 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text: str) -> Column:
    """A mark, the words of a text from position 1 on, and an empty last term."""
    padded = F.concat(F.lit("x "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.split(F.translate(padded, string.ascii_uppercase, string.ascii_lowercase), _SEPARATORS)


def document_key() -> Column:
    """A 64-bit hash of a row's text and doc_id, never null."""
    return F.xxhash64(F.coalesce("text", F.lit("")), "doc_id")


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, item, offset, term) for every word of every item.

    `item` tells apart texts that share an item_id. Items without words have
    no rows."""
    told = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), "text").distinct()
    words = told.select("item_id", "item", F.posexplode(_terms("text")).alias("offset", "word"))
    return words.where("offset > 0 AND word != ''").select("item_id", "item", (F.col("offset") - 1).alias("offset"), F.xxhash64("word").alias("term"))


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, doc_id, pos) of the words that occur in `terms`, in one
    pass over the texts; `doc` is the `document_key`. Each document also has its
    empty last term, whose position is its number of words."""
    wanted = stored(terms.select("term").union(documents.sparkSession.range(1).select(F.xxhash64(F.lit("")))).distinct(), "vocabulary")
    # The key is taken before the words are laid out, or every word would hash the text again.
    keyed = documents.select(document_key().alias("doc"), "doc_id", _terms("text").alias("words"))
    words = keyed.select("doc", "doc_id", F.posexplode("words").alias("pos", "word")).where("pos > 0")
    return stored(words.select(F.xxhash64("word").alias("term"), "doc", "doc_id", (F.col("pos") - 1).alias("pos")).join(wanted, "term"), "postings")


def _anchors(index: DataFrame, terms: DataFrame, length: int) -> DataFrame:
    """(item, o1, t1, o2, t2): offsets and terms of the rarest and the second
    rarest word of every window whose words all occur in the corpus."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    sizes = terms.groupBy("item").agg((F.max("offset") + 1).alias("size"))
    known = terms.select("item", "offset", "term").distinct().join(sizes, "item").join(counts, "term")
    known = known.withColumn("span", F.least("size", F.lit(length)))
    starts = F.expr("sequence(greatest(0, offset - span + 1), least(offset, size - span))")
    windows = known.select("item", "span", F.struct("n", "offset", "term").alias("word"), F.explode(starts).alias("start"))
    ranked = windows.groupBy("item", "start", "span").agg(F.sort_array(F.collect_list("word")).alias("words")).where("size(words) = span")
    first, second = F.col("words")[0], F.col("words")[F.least(F.lit(1), F.col("span") - 1)]
    return ranked.select("item", first["offset"].alias("o1"), first["term"].alias("t1"), second["offset"].alias("o2"), second["term"].alias("t2")).distinct()


def find_phrases(index: DataFrame, terms: DataFrame, length: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """(doc, doc_id, item_id, start, end): where `length` consecutive words of an
    item occur, or all the words of a shorter item. The end is exclusive and
    overlapping windows of one occurrence are merged.

    With a slack, words may stand up to that many places off their position in
    the phrase: a proximity match, which tolerates insertions and swaps."""
    anchors = stored(_anchors(index, terms, length), "anchors")
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    first = index.withColumnRenamed("term", "t1").join(anchors, "t1")
    first = first.select("doc", "doc_id", "item", (F.col("pos") - F.col("o1")).alias("origin"), F.col("t2").alias("term"), "o2", shifts.alias("shift"))
    first = first.withColumn("pos", F.col("origin") + F.col("o2") + F.col("shift")).distinct()
    second = index.drop("doc_id").join(anchors.select(F.col("t2").alias("term")).distinct(), "term", "left_semi")
    found = stored(first.join(second, ["doc", "term", "pos"]).select("doc", "doc_id", "item", "origin").distinct(), "candidates")

    words = stored(terms.distinct(), "items")
    places = found.join(words, "item").select("doc", "doc_id", "item_id", "item", "origin", "offset", "term", shifts.alias("shift"))
    places = places.withColumn("pos", F.col("origin") + F.col("offset") + F.col("shift"))
    near = index.drop("doc_id").join(stored(found.select("doc").distinct(), "documents"), "doc", "left_semi")
    hits = places.join(near, ["doc", "term", "pos"]).groupBy("doc", "doc_id", "item_id", "item", "origin", "offset").agg(F.min("pos").alias("pos"))

    runs = hits.withColumn("run", F.col("offset") - F.row_number().over(Window.partitionBy("doc", "doc_id", "item_id", "item", "origin").orderBy("offset")))
    spans = runs.groupBy("doc", "doc_id", "item_id", "item", "origin", "run").agg(F.count("*").alias("n"), F.min("pos").alias("start"), (F.max("pos") + 1).alias("end"))
    sizes = words.groupBy("item").agg(F.least(F.max("offset") + 1, F.lit(length)).alias("least"))
    return spans.join(sizes, "item").where("n >= least").select("doc", "doc_id", "item_id", "start", "end").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every
    row of `documents` (doc_id, text), against `benchmark` (item_id, text).

    n_hit counts the words inside any match; items_sha256 is the digest of the
    matching item_ids, sorted as strings and joined by commas. A null text has
    no words. Every row reports the matches of its own text, also where a doc_id
    is null or repeated."""
    terms = item_terms(benchmark)
    index = build_index(documents, terms)
    spans = stored(find_phrases(index, terms, length), "matches")
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    words = spans.select("doc", "start", "end").distinct().withColumn("covered", covered).groupBy("doc").agg(F.sum("covered").alias("n_hit"))
    items = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    totals = index.where(F.col("term") == F.xxhash64(F.lit(""))).select("doc", "doc_id", F.col("pos").cast("long").alias("n_words"))
    report = totals.join(words.join(items, "doc"), "doc", "left")
    n_hit, names = F.coalesce("n_hit", F.lit(0)), F.coalesce(F.array_join("items", ","), F.lit(""))
    return report.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
