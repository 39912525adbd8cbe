"""Fuzzy removal of repeated lines, with DataFrame operations only.

Lines are normalised (case, punctuation and spacing don't count) and compared by edit distance, counted in words:
similar lines differ in at most one edit for every five words of the longer one. In scripts that don't put spaces
between words each letter counts as a word, and in lines of five words or more digits don't count. Shorter lines allow
no edit, so only exact copies of them repeat.

Every similar pair is found by pairs of neighbouring words. An edit changes at most two of them, so in any fixed order
of all word pairs the first one that two similar lines share is among the first few of both: only these few are indexed.
The order puts rare pairs first, so that common phrases hardly ever bring lines together. Lines that share an indexed
pair are first compared with one leader; then only lines that aren't connected yet are compared with each other. Of
every connected group of lines the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.components import connected_components
from marketpulse.llm.storage import stored

MIN_WORDS = 5
#: One edit for every five words is a similarity of 0.8.
WORDS_PER_EDIT = 5

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: The blocks in which nearly all letters of these scripts are, and their rare ones behind the first 65,536: quick to test for.
_MAYBE_UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{A9E0}-\x{AA7F}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9D}\x{16FF0}-\x{3FFFF}]"
#: The places before and after each letter of a script without spaces; marks stay with their letter.
_LETTER_ENDS = rf"(?<=[^ ])(?=[{_UNSPACED}&&[\p{{L}}]])|(?<=[{_UNSPACED}])(?=[\p{{L}}\p{{N}}])"

#: Word pairs are counted in this many classes, by their hash, to put rare ones first.
_CLASSES = 1 << 16
_HASH_BITS = 56


def _plain_words(line: Column) -> Column:
    """The words of a line in lower case with a space between two."""
    line = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))
    unspaced = (F.octet_length(line) > F.char_length(line)) & line.rlike(_MAYBE_UNSPACED)
    return F.when(unspaced, F.regexp_replace(line, _LETTER_ENDS, " ")).otherwise(line)


def _without_digits(words: Column) -> Column:
    return F.translate(words, "123456789", "0" * 9)


def normalise(line: Column) -> Column:
    """The words of a line in lower case with a space between two, and 0 for every digit."""
    return _without_digits(_plain_words(line))


def _once(value: Column, name: str) -> Column:
    """Compute a value once per row: behind a generator the optimizer can't copy it to each place of use."""
    return F.explode(F.array(value)).alias(name)


def _edits(length: Column) -> Column:
    return F.floor(length / WORDS_PER_EDIT)


def _word_pairs(kinds: DataFrame) -> DataFrame:
    """Per line of five words or more its `key`, `length`, different neighbouring word pairs, hashed, as `pairs`, and a
    bit for each of 64 classes of words it has."""
    codes = F.transform(F.split("line", " "), lambda w: F.xxhash64(w))
    rows = kinds.where("line is not null").select("key", _once(codes, "codes"))
    bit = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(code, F.lit(64)).cast("int"))
    classes = F.aggregate("codes", F.lit(0).cast("long"), lambda bits, code: bits.bitwiseOR(bit(code)))
    pairs = F.zip_with("codes", F.slice("codes", F.lit(2), F.size("codes") - 1), lambda a, b: F.xxhash64(a, b).bitwiseAND((1 << _HASH_BITS) - 1))
    pairs = F.array_distinct(F.slice(pairs, F.lit(1), F.size("codes") - 1))
    return rows.select("key", F.size("codes").alias("length"), pairs.alias("pairs"), classes.alias("classes"))


def _frequencies(lines: DataFrame) -> bytearray:
    """For each class of word pairs how often its pairs occur, as a power of two: one byte for each class."""
    found = lines.select(F.explode("pairs").alias("pair")).groupBy(F.pmod("pair", F.lit(_CLASSES)).cast("int").alias("class")).count()
    table = bytearray(_CLASSES)
    for row in found.collect():
        table[row["class"]] = row["count"].bit_length()
    return table


def _indexed_pairs(lines: DataFrame, frequencies: bytearray) -> DataFrame:
    """The rarest word pairs of each line, as (pair, key, length, classes): as many as the allowed edits can change, and one.

    A longer line may allow one edit more, which counts where it is longer by a single word.
    """
    power = lambda pair: F.ascii(F.substring(F.lit(frequencies), F.pmod(pair, F.lit(_CLASSES)).cast("int") + 1, F.lit(1)).cast("string"))
    ranked = F.transform("pairs", lambda pair: power(pair).cast("long") * (1 << _HASH_BITS) + pair)
    last = (F.col("length") % WORDS_PER_EDIT == WORDS_PER_EDIT - 1).cast("int")
    some = F.slice(F.sort_array(ranked), F.lit(1), (2 * _edits(F.col("length")) + 1 + last).cast("int"))
    return lines.select(F.explode(some).alias("pair"), "key", "length", "classes")


def _may_be_similar(longer: str, shorter: str) -> Column:
    """Whether lengths and classes of words allow it: each edit takes at most one word away and adds at most one."""
    edits = _edits(F.col(f"{longer}.length"))
    one, two = F.col(f"{longer}.classes"), F.col(f"{shorter}.classes")
    return (
        (F.col(f"{longer}.length") - F.col(f"{shorter}.length")).between(0, edits)
        & (F.bit_count(one.bitwiseAND(F.bitwise_not(two))) <= edits)
        & (F.bit_count(two.bitwiseAND(F.bitwise_not(one))) <= edits)
    )


def _as_letters(line: Column) -> Column:
    """One character for each word, chosen by its hash from the million above U+FFFF, so that edit distance counts words."""
    codes = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(F.lit(0x10000) + F.pmod(F.xxhash64(w), F.lit(0x100000))), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def _near(pairs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Those pairs (a, b) of different lines whose texts are similar; only lines that are in a pair are read again."""
    needed = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = stored(kinds.join(needed, "key", "left_semi").select("key", _as_letters(F.col("line")).alias("line")), "candidate-lines")
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b"
    )
    allowed = _edits(F.greatest(F.length("line_a"), F.length("line_b"))).cast("int")
    return both.where(F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), allowed) >= 0).select("a", "b")


def _lines(docs: DataFrame) -> DataFrame:
    """All lines but blank ones, with a `key` that is equal for exact copies; `line` is null for short ones.

    Where a line has neither letters nor digits, the key stands for the text as it is.
    """
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    rows = rows.select("doc_id", "line_no", _once(F.trim("raw", F.lit(" \t\r\f\v")), "raw")).where("raw != ''")
    rows = rows.select("doc_id", "line_no", "raw", _once(_plain_words(F.col("raw")), "line"))
    long = F.size(F.split("line", " ", MIN_WORDS)) >= MIN_WORDS
    rows = rows.select("doc_id", "line_no", "raw", "line", _once(F.when(long, _without_digits(F.col("line"))), "long"))
    text = F.coalesce("long", F.when(F.col("line") == "", F.col("raw")).otherwise(F.col("line")))
    return rows.select("doc_id", "line_no", F.col("long").alias("line"), F.xxhash64(text).alias("key"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per doc_id of `docs` with any, the numbers (from 0) of its lines that repeat an earlier line: removed_lines.

    Earlier means a smaller doc_id, or the same document and a smaller line number. Blank lines are left alone, as
    are null texts. Rows that share a doc_id are taken as one document, so of repeated rows all keep or lose a line.
    """
    lines = stored(_lines(docs), "lines")
    kinds = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("count"), F.first("line").alias("line"))
    kinds = stored(kinds, "line-kinds")
    profiles = stored(_word_pairs(kinds), "line-word-pairs")
    indexed = _indexed_pairs(profiles, _frequencies(profiles))

    leaders = indexed.groupBy("pair").agg(F.min("key").alias("leader"), F.max("key").alias("last")).where("leader != last")
    met = stored(indexed.join(leaders.select("pair", "leader"), "pair"), "met-lines")
    pairs = met.where("key != leader").select("key", "length", "classes", "leader").distinct().alias("a")
    leaders = profiles.select("key", "length", "classes").alias("b")
    pairs = pairs.join(leaders, F.col("a.leader") == F.col("b.key")).where(_may_be_similar("a", "b") | _may_be_similar("b", "a"))
    links = stored(_near(stored(pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), "line-pairs"), kinds), "line-links")

    roots = connected_components(links)
    rooted = met.join(roots, met.key == roots.node, "left").select("pair", "key", "length", "classes", F.coalesce("root", "key").alias("root"))
    mixed = rooted.groupBy("pair").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rooted = stored(rooted.join(mixed.select("pair"), "pair"), "unconnected-lines")
    meet = (F.col("a.pair") == F.col("b.pair")) & (F.col("a.root") != F.col("b.root")) & _may_be_similar("a", "b")
    across = rooted.alias("a").join(rooted.alias("b"), meet).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()
    roots = connected_components(links.union(_near(stored(across, "line-pairs"), kinds)))

    rooted = kinds.select("key", "first", "count").join(roots, kinds.key == roots.node, "left")
    linked = rooted.where("root is not null")
    kept = linked.groupBy("root").agg(F.min("first").alias("kept"))
    repeated = linked.join(kept, "root").select("key", "kept").union(
        rooted.where("root is null and count > 1").select("key", F.col("first").alias("kept"))
    )
    repeated = stored(repeated, "repeated-lines")
    found = lines.select("doc_id", "line_no", "key").join(repeated, "key").where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("kept")))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with its columns in their order, whatever they are called, and without the lines that `repeated_lines` finds."""
    removed = repeated_lines(docs).select(F.col("doc_id").alias("id"), "removed_lines").alias("removed")
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(F.col("removed.id")), "left")
    numbers = F.col("removed.removed_lines")
    lines = F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(numbers, i))
    text = F.when(numbers.isNull(), docs["text"]).otherwise(F.array_join(lines, "\n")).alias("text")
    return joined.select(*(text if c == "text" else docs[c] for c in docs.columns))
