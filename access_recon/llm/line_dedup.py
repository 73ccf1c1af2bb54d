"""Lines that repeat an earlier line, but for at most one letter.

Of two lines with one letter replaced, added or left out, all but a short piece
is the same. Lines that agree outside such a piece get hashed keys for each
letter of it, and two lines have a key in common exactly when their edit
distance is 1. All of it is built-in expressions; no pair of lines is ever formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from access_recon.llm.tables import stored

LINE = ["hash_a", "hash_b"]
PLACE = ["doc_id", "text_hash", "at"]
FILTER_BITS = 24


def line_hashes(text: Column) -> list[Column]:
    """96 bits that tell lines apart."""
    return [F.xxhash64(text).alias("hash_a"), F.hash(text).alias("hash_b")]


def lines_of(docs: DataFrame) -> DataFrame:
    """One row for each line that isn't blank: the document's key, at, line, n (letters)."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
            .withColumn("line", F.trim("line")).where("line <> ''").withColumn("n", F.length("line")))


def halves() -> Column:
    """Hashes of a line's first and last half, with their number of letters.

    Of two lines one letter apart in length, one of the two cuts gives the same.
    """
    return F.expr("""array_distinct(flatten(transform(array(n div 2, (n - 1) div 2), m -> array(
        xxhash64(1, m, left(line, m)), xxhash64(2, m, right(line, m))))))""")


def lines_with_half_a_partner(lines: DataFrame) -> DataFrame:
    """The lines that share their first or last half with another line.

    Two lines that differ in one letter have one half in common, so only these
    need keys. ``lines`` is a stored table with the column ``halves``.
    """
    keys = lines.select(*LINE, F.explode("halves").alias("half"))
    shared = (keys.groupBy("half").agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high"))
              .where("low < high").select("half"))
    return keys.join(shared, "half", "left_semi").select(*LINE).distinct()


def possible_lines(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``lines`` that a filter of fixed size lets through: all ``wanted`` ones and few others.

    It goes to every task, so that the texts of other lines never leave theirs."""
    slot = F.pmod("hash_a", F.lit(1 << FILTER_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(hash_a, 64) as int))")
    words = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return (lines.select("*", word).join(F.broadcast(words), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def pieces(lines: DataFrame) -> DataFrame:
    """Each line once for each short piece of it, with hashes of all around the piece.

    A line is cut as its own length asks, and as that of a line one letter
    shorter (``longer``). Pieces have about as many letters as there are pieces.
    Words with digits count as around every piece, so that they must be equal.
    """
    cuts = F.expr("""flatten(transform(array(n, n - 1), m -> transform(
        sequence(0, (m - 1) div cast(ceil(sqrt(m)) as int)), i -> struct(
            m < n as longer, cast(i * ceil(sqrt(m)) as int) as head,
            cast(greatest(m - (i + 1) * ceil(sqrt(m)), 0) as int) as tail))))""")
    around = [F.expr("left(line, cut.head)"), F.expr("right(line, cut.tail)"), "cut.head", "cut.tail", "numbers"]
    return (lines.withColumn("numbers", F.hash(F.regexp_extract_all("line", F.lit(r"\S*\p{Nd}\S*"), F.lit(0))))
            .withColumn("cut", F.explode(cuts))
            .select(*LINE, "first", "cut.longer", F.xxhash64(*around).alias("around_a"), F.hash(*around).alias("around_b"),
                    F.expr("substring(line, cut.head + 1, n - cut.head - cut.tail)").alias("piece")))


def letter_keys(pieces: DataFrame) -> DataFrame:
    """The keys of each piece: a hole in place of each letter, or between two letters.

    A hole between letters meets the hole in place of a letter of a longer line.
    """
    holes = F.expr("""concat(
        transform(sequence(1, length(piece)), i -> struct(
            i, concat(left(piece, i - 1), '_', substring(piece, i + 1)) as rest)),
        if(longer, array(), transform(sequence(1, length(piece) + 1), i -> struct(
            i, concat(left(piece, i - 1), '_', substring(piece, i)) as rest))))""")
    key = ["around_a", "around_b", "hole.i", "hole.rest"]
    return (pieces.withColumn("hole", F.explode(holes))
            .select(*LINE, "first", F.xxhash64(*key).alias("key_a"), F.hash(*key).alias("key_b")))


def needless_lines(keys: DataFrame) -> DataFrame:
    """The lines within one letter of an earlier line that stays.

    ``keys`` is a stored table of the lines' keys. A line stays when it is the
    earliest at all its keys; what shares a key with it goes. The others are
    looked at again without these, until none is left.
    """
    gone = []
    while not keys.isEmpty():
        earliest = F.min(F.struct("first", *LINE)).over(Window.partitionBy("key_a", "key_b"))
        turn = keys.withColumn("before", earliest).select(
            *LINE, F.col("before.hash_a").alias("before_a"), F.col("before.hash_b").alias("before_b"),
            (F.col("before.first") < F.col("first")).alias("later"))
        stay = turn.groupBy(*LINE).agg(F.max("later").alias("later")).where("NOT later").select(*LINE)
        near = turn.where("later").join(stay.toDF("before_a", "before_b"), ["before_a", "before_b"], "left_semi")
        gone.append(stored(near.select(*LINE).distinct(), "near-lines"))
        keys = stored(keys.join(stay.union(gone[-1]), LINE, "left_anti"), "open-lines")
    return reduce(DataFrame.union, gone, keys.select(*LINE))


def repeated_lines(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """doc_id, text_hash and ``at`` of each line that an earlier line makes needless.

    Lines stand in the order of doc_id and place; they are compared without
    the blanks around them. A line goes if an earlier one is equal, or if an
    earlier one that stays is within an edit distance of one letter, both have
    ``least_letters`` or more, and their words with digits are the same.
    """
    lines = stored(lines_of(docs).select(*PLACE, *line_hashes(F.col("line")),
                                         F.when(F.col("n") >= least_letters, halves()).alias("halves")), "lines")
    firsts = stored(lines.groupBy(*LINE).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies")),
                    "first-lines")

    alike = stored(lines_with_half_a_partner(lines), "half-alike")
    texts = lines_of(docs).where(F.col("n") >= least_letters).select("line", "n", *line_hashes(F.col("line")))
    # No semi-join here: Spark would do that first, and move the texts of all lines.
    texts = (possible_lines(texts, alike).join(alike, LINE)
             .groupBy(*LINE, "n").agg(F.min("line").alias("line"))
             .join(firsts.select(*LINE, "first"), LINE))
    around = stored(pieces(texts), "line-pieces")
    keys = stored(letter_keys(shared(around, ["around_a", "around_b"])), "letter-keys")
    near = needless_lines(stored(shared(keys, ["key_a", "key_b"]), "near-keys"))

    needless = (firsts.join(near.withColumn("near", F.lit(True)), LINE, "left").where("near OR copies > 1")
                .select(*LINE, F.when(F.col("near").isNull(), F.col("first")).alias("stays")))
    return (lines.join(needless, LINE).where(F.col("stays").isNull() | (F.struct(*PLACE) != F.col("stays")))
            .select(*PLACE).distinct())


def shared(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key another line has, too."""
    held = rows.groupBy(*key).agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high")).where("low < high")
    return rows.join(held.select(*key), key, "left_semi")


def drop_repeated_lines(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """``docs`` without needless lines (see repeated_lines), and ``lines_removed``.

    Blank lines stay. Null and empty texts are unchanged. Rows with the same id
    and text are one document and keep the same lines. A column lines_removed
    of ``docs`` is replaced.
    """
    gone = (repeated_lines(docs, least_letters).groupBy("doc_id", "text_hash")
            .agg(F.collect_set("at").alias("gone")).alias("g"))
    keep = [c for c in docs.columns if c.lower() not in ("text", "lines_removed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text", F.xxhash64("text").alias("hash"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("g.gone", i)), "\n")
    return (rows.join(gone, F.expr("row.doc_id <=> g.doc_id AND hash = g.text_hash"), "left")
            .select("row", F.when(F.col("g.gone").isNull(), F.col("text")).otherwise(left).alias("left"),
                    F.coalesce(F.size("g.gone"), F.lit(0)).alias("removed"))
            .select("row.*", F.col("left").alias("text"), F.col("removed").alias("lines_removed")))
