"""Benchmark decontamination with a positional inverted index.

Every window of a benchmark item is looked up by its rarest words. The index stores where these words stand in the
corpus (term, document, position). Positions minus the word's place in the item give the alignments of an item with a
document. The rarest word alone proposes them, and the lists of the next rarest only thin them out, so common words
never meet each other. Where all lists agree, the document's own words are compared with the window. Lists that meet a
few words apart are near matches. All of it is DataFrame operations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored

WINDOW = 10
RARE_TERMS = 3
SLOP = 3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text, A to Z in lower case. The first and last element may be empty, none between."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)), _SEPARATORS)


def _once(value: Column, name: str) -> Column:
    """Compute a value once per row: behind a generator the optimizer can't copy it to each place of use."""
    return F.explode(F.array(value)).alias(name)


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """Per benchmark item with words: item (a key of its own), item_id as text, its words, and the width of its windows."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    return rows.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.least(F.size("words"), F.lit(window)).alias("width"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    words = docs.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("pos", "term"))
    return words.join(terms, "term")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings (term, doc_id, pos) of some terms (term), stored in the shared folder."""
    return stored(_occurrences(docs, terms).select("term", "doc_id", "pos"), "postings")


def rare_terms(docs: DataFrame, items: DataFrame, count: int = RARE_TERMS) -> DataFrame:
    """The `count` rarest words in the corpus of each window of each item, rarest first, as terms (count, place, term).

    Neighbouring windows mostly have the same ones: these share a row with all their `starts` and a key, `probe`.
    """
    placed = items.select("item", "width", F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))
    placed = stored(placed, "item-terms")
    frequency = _occurrences(docs, stored(placed.select("term").distinct(), "terms")).groupBy("term").count()
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("width") + 1), F.least("place", F.col("length") - F.col("width")))
    inside = placed.join(frequency, "term", "left").select(
        "item", F.explode(starts).alias("start"), F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term").alias("term")
    )
    windows = inside.groupBy("item", "start").agg(F.slice(F.sort_array(F.collect_list("term")), 1, count).alias("terms"))
    return windows.groupBy("item", "terms").agg(F.collect_list("start").alias("starts")).withColumn("probe", F.xxhash64("item", "terms"))


def _terms_of_rank(rare: DataFrame, rank: int) -> DataFrame:
    return rare.where(F.size("terms") > rank).select("probe", F.col("terms")[rank]["term"].alias("term"), F.col("terms")[rank]["place"].alias("place"))


def _thinned(found: DataFrame, terms: DataFrame, postings: DataFrame, band: int) -> DataFrame:
    """The alignments that the list of one more word of their windows supports too.

    `same` says that all words so far have one shift; `even` and `odd` that their shifts lie in one stretch of `band`
    places, where the two kinds of stretches overlap by half. Without a band only `same` counts. Postings are met by
    blocks of positions, so that a word that fills a long document isn't paired with itself all over.
    """
    reach = max(band - 1, 0)
    block = 2 * reach + 1
    expected = F.col("shift") + F.col("place")
    blocks = F.array_distinct(F.array(F.floor((expected - reach) / block), F.floor((expected + reach) / block)))
    asked = found.join(terms, "probe", "left").withColumn("block", F.explode_outer(blocks))
    lists = postings.select("term", "doc_id", "pos", F.floor(F.col("pos") / block).alias("block"))
    met = asked.join(lists, ["term", "doc_id", "block"], "left")
    other = F.col("pos") - F.col("place")
    checks = {"same": other == F.col("shift")}
    if band:
        checks |= {name: _stretch(other, band, name) == _stretch(F.col("shift"), band, name) for name in ("even", "odd")}
    supported = [F.bool_or(F.col(n) & (F.col("term").isNull() | F.coalesce(c, F.lit(False)))).alias(n) for n, c in checks.items()]
    return met.groupBy("doc_id", "probe", "shift").agg(*supported).where(" or ".join(checks))


def _stretch(shift: Column, band: int, kind: str) -> Column:
    return F.floor((shift + (band // 2 if kind == "odd" else 0)) / band)


def _alignments(docs: DataFrame, items: DataFrame, slop: int | None, count: int) -> tuple[DataFrame, DataFrame]:
    """Where the rarest words of the items' windows stand together in `docs`, and the windows' probes (see `rare_terms`)."""
    rare = stored(rare_terms(docs, items, count), "rare-terms")
    postings = build_index(docs, stored(rare.select(F.explode("terms.term").alias("term")).distinct(), "indexed-terms"))
    band = 0 if slop is None else 2 * slop + 2
    flags = [F.lit(True).alias(n) for n in (("same", "even", "odd") if band else ("same",))]
    found = postings.join(_terms_of_rank(rare, 0), "term").select("doc_id", "probe", (F.col("pos") - F.col("place")).alias("shift"), *flags)
    for rank in range(1, count):
        found = _thinned(found, _terms_of_rank(rare, rank), postings, band)
    return stored(found, "alignments"), rare


def _windows_to_compare(found: DataFrame, rare: DataFrame, items: DataFrame) -> DataFrame:
    """Per document (found_in) the windows that may stand in it: whose they are, where, how wide, and a hash of their words."""
    code = F.xxhash64(F.slice("words", F.col("start") + 1, F.col("width"))).alias("code")
    windows = rare.select("probe", "item", F.explode("starts").alias("start")).join(items, "item").select("probe", "item_id", "start", "width", code)
    window = F.struct("item_id", (F.col("shift") + F.col("start")).alias("at"), "width", "code")
    return found.where("same").join(windows, "probe").groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set(window).alias("windows"))


def _occurring(words: str) -> Column:
    """Those `windows` whose words the document really has at their place."""
    inside = lambda w: (w["at"] >= 0) & (w["at"] + w["width"] <= F.size(words))
    return F.filter("windows", lambda w: inside(w) & (F.xxhash64(F.slice(words, F.greatest(w["at"], F.lit(0)) + 1, w["width"])) == w["code"]))


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP, rare_count: int = RARE_TERMS
) -> DataFrame:
    """Per row of `docs` (doc_id, text): its words inside occurrences of benchmark windows, and whose they are.

    A window is `window` consecutive words of an item (item_id, text), or all words of a shorter item. Columns:
    n_words, n_hit (words inside an exact occurrence), items (sorted ids, as text, of items that occur) and near_items
    (ids of items with a window whose rare words all have shifts in one stretch of 2 * slop + 2 places, exact
    occurrences included). Null texts have no words, items without words occur nowhere, a null item_id counts but
    isn't listed. doc_id identifies a document: repeated rows each get the same result, and a row without doc_id
    isn't looked up.
    """
    items = stored(_items(benchmark, window).distinct(), "items")
    found, rare = _alignments(docs, items, slop, rare_count)
    owners = rare.select("probe", "item").join(items.select("item", "item_id"), "item").select("probe", "item_id")
    near = found.where("even or odd").join(owners, "probe").groupBy(F.col("doc_id").alias("found_in")).agg(F.array_sort(F.collect_set("item_id")).alias("near_items"))
    candidates = stored(_windows_to_compare(found, rare, items).join(near, "found_in", "full"), "windows-to-compare")

    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id") == F.col("found_in"), "left")
    words = texts.select("doc_id", "windows", "near_items", _once(split_words(F.col("text")), "words"))
    compared = words.select(
        "doc_id", (F.size("words") - (F.element_at("words", 1) == "").cast("int")
                   - ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")).cast("long").alias("n_words"),
        "near_items", _once(F.coalesce(_occurring("words"), F.array().cast("array<struct<item_id:string,at:int,width:int,code:long>>")), "real"),
    )
    places = F.flatten(F.transform("real", lambda w: F.sequence(w["at"], w["at"] + w["width"] - 1)))
    return compared.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("real.item_id", lambda i: i.isNotNull()))).alias("items"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, rare_count: int = RARE_TERMS) -> DataFrame:
    """The rows of `docs` without any word inside an occurrence of a benchmark window, with all their columns.

    Only documents in which the rarest words of a window stand together are compared with it. Null texts and rows
    without doc_id stay; of repeated rows all or none stay.
    """
    items = stored(_items(benchmark, window).distinct(), "items")
    found, rare = _alignments(docs, items, None, rare_count)
    candidates = stored(_windows_to_compare(found, rare, items), "windows-to-compare")
    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id") == F.col("found_in"))
    words = texts.select("doc_id", "windows", _once(split_words(F.col("text")), "words"))
    hit = words.where(F.size(_occurring("words")) > 0).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["_hit"], "left_anti")
