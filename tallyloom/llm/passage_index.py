"""Find the passages of a small set of texts, such as a benchmark, in a corpus, by a positional inverted index.

The index holds a posting for every place in the corpus where a word of the wanted texts
stands: the word's hash, the document and the position. A wanted text (item) is cut into
windows of consecutive words. The search begins with the two rarest words of each window.
Their posting lists, moved by the words' places in the item, are intersected; what both
share is an alignment of item and document. Only then are the lists of the other words
read, and only for documents with an alignment. A window occurs where all its words match.

With ``slack`` above 0, a word may lie up to that many places off, which finds passages
with a few words put in, left out or swapped (proximity matches).

Words are runs of letters, digits and characters outside ASCII; only A to Z are lower-cased.
64-bit hashes stand for words. Null and empty texts have no words. Rows that are equal in id
and text get equal results, and rows that share only an id are told apart by their texts.
A long text is only more postings. No step gathers a document or a word in one task, since
lists are joined by document and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import row_keys, split_by_keys, stored

BREAKS = "[\\x00-/:-@\\[-`{-\\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL = 1 << 20  # tables of the wanted texts up to this many short rows are broadcast


def _words(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), BREAKS)


def _term(word: str) -> Column:
    """Hash of a word with A to Z lower-cased. Few words change by ``lower``, and only those are translated."""
    small = F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))
    return F.xxhash64(small).alias("term")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL else table


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, place, term)``: the words of the distinct items; ``item`` is a hash of id and text."""
    rows = items.select(F.xxhash64(id_col, text_col).alias("item"), F.col(text_col).alias("text")).dropDuplicates(["item"])
    words = rows.select("item", F.posexplode(F.filter(_words("text"), lambda w: w != "")).alias("place", "word"))
    return words.select("item", "place", _term("word"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Postings ``(term, k1, k2, at)`` of the given ``term`` hashes in ``docs``, stored; ``k1, k2`` stand for the document."""
    body = docs.select(*row_keys(F.col(id_col), F.col(text_col)), F.posexplode(_words(text_col)).alias("at", "word"))
    found = body.where("word != ''").select(_term("word"), "k1", "k2", "at")
    return stored(found.join(_small(stored(terms.select("term").distinct(), "wanted-terms")), "term"), "postings")


def _rarest(terms: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """The two rarest words of each window, as distinct ``(item, place_1, term_1, place_2, term_2)``."""
    known = terms.join(postings.groupBy("term").count(), "term", "left").select(
        "item", F.struct("place", F.coalesce("count", F.lit(0)).alias("n"), "term").alias("word"))
    whole = known.groupBy("item").agg(F.array_sort(F.collect_list("word")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    rare = F.array_sort(F.transform(F.slice("words", F.col("start"), window), lambda w: F.struct(w["n"], w["place"], w["term"])))
    pairs = whole.select("item", "words", F.explode(starts).alias("start")).select("item", rare.alias("rare"))
    pairs = pairs.where(F.col("rare")[0]["n"] > 0)
    second = F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0])
    return pairs.select("item", *[x[f].alias(f"{f}_{i}") for i, x in ((1, F.col("rare")[0]), (2, second)) for f in ("place", "term")]).distinct()


def _about(at: Column, slack: int) -> Column:
    """The places up to ``slack`` away, as rows."""
    return F.explode(F.array(*[at + i for i in range(-slack, slack + 1)])).alias("at")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, id_col: str = "doc_id",
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(k1, k2, item, at)``: every document word, by position, that lies in an occurrence of a window of an item.

    An item of fewer words than ``window`` is one window. ``k1, k2`` are the ``row_keys`` of the
    document's id and text, and ``item`` is the ``xxhash64`` of the item's id and text.
    """
    terms = stored(item_terms(items, item_col, text_col), "item-terms")
    postings = build_index(docs, terms, id_col, text_col)
    pairs = _small(stored(_rarest(terms, postings, window), "rarest-terms"))
    first = postings.join(pairs, F.col("term") == F.col("term_1")).select(
        "k1", "k2", "item", (F.col("at") - F.col("place_1")).alias("shift"), "place_2", F.col("term_2").alias("term"))
    second = postings.join(_small(pairs.select(F.col("term_2").alias("term")).distinct()), "term", "left_semi")
    if slack:
        second = second.select("k1", "k2", "term", _about(F.col("at"), slack))
    aligned = first.withColumn("at", F.col("shift") + F.col("place_2")).join(second, ["k1", "k2", "term", "at"])
    aligned = stored(aligned.select("k1", "k2", "item", "shift").distinct(), "alignments")

    # A word's place in the document follows from the alignment, so the other lists are joined by position.
    wanted = aligned.join(_small(terms), "item").select("k1", "k2", "item", "shift", "place", "term", _about(F.col("shift") + F.col("place"), slack))
    near, _ = split_by_keys(postings, aligned, "k1")
    met = wanted.join(near.distinct(), ["k1", "k2", "term", "at"]).groupBy("k1", "k2", "item", "shift").agg(
        F.collect_set(F.struct("place", "at")).alias("met"))
    sizes = terms.groupBy("item").agg(F.least(F.count("*"), F.lit(window)).cast("int").alias("size"))
    places = F.array_sort(F.array_distinct(F.col("met.place")))
    full = F.filter("places", lambda p, i: F.get("places", i + F.col("size") - 1) == p + F.col("size") - 1)
    # A word counts if a full window begins at most a window before it.
    hits = met.join(_small(sizes), "item").withColumn("places", places).withColumn("begins", full).where(F.size("begins") > 0)
    within = F.filter("met", lambda m: F.exists("begins", lambda b: (m["place"] >= b) & (m["place"] < b + F.col("size"))))
    return hits.select("k1", "k2", "item", F.explode(within).alias("hit")).select("k1", "k2", "item", F.col("hit.at").alias("at")).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, id_col: str = "doc_id",
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` (words in passages of items) and ``items`` (ids found, as sorted strings)."""
    found = stored(find_passages(docs, items, window, slack, id_col, item_col, text_col), "passages")
    hit = found.select("k1", "k2", "at").distinct().groupBy("k1", "k2").agg(F.count("*").alias("n_hit"))
    names = items.select(F.xxhash64(item_col, text_col).alias("item"), F.col(item_col).cast("string").alias("name")).distinct()
    named = found.select("k1", "k2", "item").distinct().join(names, "item").groupBy("k1", "k2").agg(
        F.array_sort(F.collect_set("name")).alias("items"))
    words = F.size(F.array_remove(_words(text_col), "")).cast("long").alias("n_words")
    counted = docs.select(F.col(id_col), *row_keys(F.col(id_col), F.col(text_col)), words)
    return counted.join(stored(hit.join(named, ["k1", "k2"], "left"), "document-hits"), ["k1", "k2"], "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
