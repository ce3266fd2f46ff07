"""Remove lines that repeat an earlier line, exactly or up to a small edit.

Lines are compared as sequences of lower-cased words.  Two lines lie within the
edit bound when one word is changed, added or missing.  Such lines agree once the
edited word is deleted, so every line emits the hashes of itself without each
word, and equal hashes meet in a join.

Only lines that can have a partner emit their deletions.  One edit leaves either
the first or the second half of a line as it was; a first join on hashed halves
tells which lines share one.

A whole word is too much of a short line.  Short lines are compared without
punctuation, except in numbers, and up to one letter, by the same kind of join:
they emit hashes of themselves without each letter.  Letters of numerals and of
words under four letters must agree, so 'Part I' and 'Part II' stay apart.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furlong.llm.sizes import small_side
from furlong.session import ensure_checkpoint_dir

#: Shorter lines may differ in punctuation and one letter instead of one word.
MIN_WORDS = 8
#: So many characters a short line needs to differ in one letter.
MIN_LETTERS = 8
#: Punctuation and symbols outside numbers, and sentence marks after them.
MARKS = r"(?<!\p{N})[\p{P}\p{So}|&&[^#]](?!\p{N})|[.,;:!?](?!\S)"
_LETTER = r"[\p{L}&&[^一二三四五六七八九十百千]]"
#: Letters of Roman numerals.
NUMERALS = r"(?<=(?<!\p{L})[ivxlcdm]{0,12})[ivxlcdm](?=[ivxlcdm]*(?!\p{L}))"
#: What may differ: letters of words with at least four and no digit, and a blank between two words.
EDITABLE = (f"(?<!\\p{{N}}{_LETTER}{{0,12}})(?:{_LETTER}(?={_LETTER}{{3}})|(?<={_LETTER}){_LETTER}(?={_LETTER}{{2}})|"
            f"(?<={_LETTER}{{2}}){_LETTER}(?={_LETTER})|(?<={_LETTER}{{3}}){_LETTER})(?!{_LETTER}*\\p{{N}})|"
            f"(?<={_LETTER}) (?={_LETTER})")
#: Halves have a multiple of this many words.
STEP = 2


def line_words(line: Column) -> Column:
    """Lower-cased words of a line."""
    return F.array_remove(F.split(F.lower(F.translate(line, "\t\r\x0b\x0c", "    ")), " "), "")


def _halves(words: Column) -> Column:
    """Hashes of the first and second half of a line, two or four; empty for short lines.

    Halves are half as long as the number of words rounded down to a multiple of STEP, so
    lines of nearly the same length cut them alike.  A line of just that many words also
    cuts them as the lines one word shorter do.
    """
    n = F.size(words)

    def cut(length: Column) -> list[Column]:
        size = F.floor(length / (2 * STEP)).cast("int") * STEP
        return [F.xxhash64(size, F.lit(1), F.slice(words, 1, size)),
                F.xxhash64(size, F.lit(2), F.slice(words, n - size + 1, size))]

    return (F.when(n < MIN_WORDS, F.array().cast("array<bigint>"))
            .when(n % (2 * STEP) == 0, F.array(*cut(n), *cut(n - 1))).otherwise(F.array(*cut(n))))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ in at most one word changed, added or missing."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    same = lambda x, y: rest(a, at + x) == rest(b, at + y)
    return F.when(at == 0, True).otherwise(same(1, 1) | same(1, 0) | same(0, 1))


def _plain(words: Column) -> Column:
    """The words of a short line without punctuation; nothing for others."""
    text = F.regexp_replace(F.array_join(words, " "), MARKS, " ")
    return F.when(F.size(words) < MIN_WORDS, F.trim(F.regexp_replace(text, " +", " ")))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per text with the hash, number of words, hashed halves and, if short, the plain words of every line."""
    words = F.transform(F.split("text", "\n"), line_words)
    return docs.select("doc_id", words.alias("words")).select(
        "doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("keys"),
        F.transform("words", lambda w: F.size(w)).alias("sizes"),
        F.transform("words", _halves).alias("halves"), F.transform("words", _plain).alias("plain"))


def _line(*values: str) -> Column:
    """Rows of (pos, ...) from the parallel arrays of :func:`hashed_lines`, without blank lines."""
    at = F.sequence(F.lit(0), F.size("keys") - 1)
    rows = F.transform(at, lambda i: F.struct(i.alias("pos"), *(F.get(v, i).alias(v) for v in values)))
    return F.inline(F.filter(rows, lambda r: r["sizes"] > 0))


def _likely(hashed: DataFrame) -> DataFrame:
    """Lines that share a half with another, by key, and what their partners need them to emit.

    ``changes``: the line without each word, to meet lines as long; ``shorter``: the same, to
    meet lines one word shorter; ``whole``: the line as it is, to meet lines one word longer.
    """
    distinct = (hashed.select(_line("keys", "sizes", "halves")).where(F.size("halves") > 0)
                .groupBy(F.col("keys").alias("key")).agg(F.first("sizes").alias("n"), F.first("halves").alias("halves")))
    # the words that a line has beyond the shortest that can share this half
    extra = F.when(F.col("i") < 2, F.col("n") % (2 * STEP)).otherwise(F.lit(2 * STEP))
    halves = distinct.select("key", "n", F.posexplode("halves").alias("i", "half")).select("key", "half", extra.alias("extra"))
    counts = halves.groupBy("half").agg(*(F.count_if(F.col("extra") == r).alias(f"n{r}") for r in range(2 * STEP + 1)))
    names = [f"n{r}" for r in range(2 * STEP + 1)]
    shared = counts.where(" + ".join(names) + " > 1").select("half", F.array(*names).alias("with_extra"))
    others = lambda step: F.coalesce(F.try_element_at("with_extra", F.nullif(F.col("extra") + 1 + step, F.lit(0))), F.lit(0))
    return (halves.join(shared, "half").groupBy("key")
            .agg(F.bool_or(others(0) > 1).alias("changes"), F.bool_or(others(-1) > 0).alias("shorter"),
                 F.bool_or(others(1) > 0).alias("whole"))
            .where("changes or shorter or whole"))


def _partners(variants: DataFrame) -> DataFrame:
    """line and ``partner``, the earliest place before the line's own whose variants meet one of the line's."""
    earliest = (variants.groupBy("key").agg(
        F.min(F.when(F.coalesce("is_whole", F.lit(True)), F.col("place"))).alias("whole"),
        F.min(F.when(~F.coalesce("is_whole", F.lit(False)), F.col("place"))).alias("cut"), F.count("*").alias("c"))
        .where("c > 1").drop("c"))
    # a changed part meets any deletion at its place, a whole line meets deletions and a deletion a whole line
    partner = F.when(F.col("is_whole"), F.col("cut")).otherwise(F.col("whole"))
    return (variants.join(earliest, "key").withColumn("partner", partner).where("partner < place")
            .groupBy("line").agg(F.min("partner").alias("partner")))


def _variants(parts: DataFrame) -> DataFrame:
    """Hashes that lines within one edit have in common: line, place, key and is_whole.

    ``parts`` has a row for each word or letter of a line, with its position ``at``, the
    line's number ``n`` of them and what to emit, as in :func:`_likely`.
    """
    # a deletion's hash combines the hashed (position, part) pairs that remain, later parts one position lower
    line = Window.partitionBy("line")
    upto = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, moved = F.xxhash64("at", "word"), F.xxhash64(F.col("at") - 1, "word")
    xor = lambda a, b: a.bitwiseXOR(b)
    deleted = (parts.withColumn("here", here).withColumn("moved", moved)
               .withColumn("all", F.bit_xor("here").over(line))
               .withColumn("before", xor(F.bit_xor("here").over(upto), F.col("here")))
               .withColumn("after", xor(F.bit_xor("moved").over(line), F.bit_xor("moved").over(upto)))
               .withColumn("left", xor(F.col("before"), F.col("after"))))
    variant = lambda when, whole, *parts: F.when(when, F.struct(F.xxhash64(*parts).alias("key"), F.lit(whole).alias("is_whole")))
    return (deleted.select("line", "place", F.explode(F.array_compact(F.array(
        variant(F.col("changes"), None, F.lit("changed"), "n", "at", "left"),
        variant(F.col("shorter"), False, F.lit("length"), F.col("n") - 1, "left"),
        variant(F.col("whole") & (F.col("at") == 0), True, F.lit("length"), "n", "all")))).alias("v"))
            .select("line", "place", "v.key", "v.is_whole").checkpoint())


def near_short_repeats(hashed: DataFrame) -> DataFrame:
    """Keys of short lines that equal an earlier one but for punctuation and at most one letter."""
    lines = (hashed.select("doc_id", _line("keys", "sizes", "plain")).where("plain <> ''")
             .groupBy(F.col("keys").alias("key"), "plain").agg(F.min(F.struct("doc_id", "pos")).alias("place")).checkpoint())
    alike = lines.groupBy("plain").agg(F.min("place").alias("place"))
    # the same text with a plus for each letter that may differ
    mask = F.regexp_replace(F.regexp_replace("plain", NUMERALS, "0"), EDITABLE, "+")
    letters = (alike.select(F.col("place").alias("line"), "place", F.char_length("plain").alias("n"), F.posexplode(
        F.arrays_zip(F.split("plain", "").alias("word"), F.split(mask, "").alias("mask"))).alias("at", "letter"))
        .withColumn("edit", (F.col("letter.mask") == "+") & (F.col("n") >= MIN_LETTERS))
        .select("line", "place", "n", F.col("edit").alias("changes"), F.col("edit").alias("shorter"),
                F.lit(True).alias("whole"), "at", "letter.word"))
    met = _partners(_variants(letters)).checkpoint()
    pairs = (lines.select(F.col("place").alias("line"), F.col("plain").alias("mine"))
             .join(small_side(met), "line").checkpoint())
    edited = (lines.select(F.col("place").alias("partner"), F.col("plain").alias("theirs"))
              .join(small_side(pairs, "1 + length(mine) / 32"), "partner")
              .where(within_one_edit(F.split("mine", ""), F.split("theirs", ""))).select(F.col("line").alias("place")))
    return (lines.join(alike.withColumnRenamed("place", "first"), "plain").where("first < place").select("key")
            .unionByName(lines.join(edited, "place", "left_semi").select("key")))


def near_repeats(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Keys of lines that have an earlier line within one edited word."""
    emits = _likely(hashed).checkpoint()
    likely = (hashed.select("doc_id", _line("keys", "sizes")).withColumnRenamed("keys", "key")
              .join(small_side(emits), "key")
              .groupBy("key", "changes", "shorter", "whole").agg(F.min(F.struct("doc_id", "pos")).alias("place"))
              .select("key", "changes", "shorter", "whole", "place.doc_id", "place.pos").checkpoint())
    texts = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .join(small_side(likely), ["doc_id", "pos"])
             .select(F.col("key").alias("line"), F.struct("doc_id", "pos").alias("place"), "changes", "shorter", "whole",
                     line_words(F.col("line")).alias("words")).checkpoint())

    words = texts.select("line", "place", F.size("words").alias("n"), "changes", "shorter", "whole",
                         F.posexplode("words").alias("at", "word"))
    other = texts.select(F.col("place").alias("partner"), F.col("words").alias("theirs"))
    return (_partners(_variants(words)).join(texts.select("line", "words"), "line").join(other, "partner")
            .where(within_one_edit(F.col("words"), F.col("theirs"))).select(F.col("line").alias("key")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``dropped``, the positions from 0 of the lines that repeat an earlier one.

    Earlier means a smaller doc_id, or a smaller position in the same text.  Lines
    without a word never count as repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = hashed_lines(docs).checkpoint()
    near = near_repeats(docs, hashed).unionByName(near_short_repeats(hashed)).withColumn("near", F.lit(True))
    lines = hashed.select("doc_id", _line("keys", "sizes")).select("doc_id", "pos", F.col("keys").alias("key"))
    repeats = (lines.groupBy("key").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("copies"))
               .join(near, "key", "left").where("near or copies > 1"))
    return (lines.join(repeats, "key")
            .where(F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "pos") != F.col("first")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number as ``lines_dropped``.

    Missing texts stay missing and lines without a word stay.  A text whose every
    line repeats earlier ones keeps only such blank lines, if any.  A repeated row
    with the same doc_id and text counts as one document.  All other columns stay,
    but a column ``lines_dropped`` of ``docs`` is replaced.
    """
    row, text, dropped = F.col("row"), F.col("row.text"), F.col("dropped")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    rest = F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))
    # the columns travel in a struct, so none of their names can clash
    return docs.select("doc_id", F.struct("*").alias("row")).join(repeated_lines(docs), "doc_id", "left").select(
        *((rest if c == "text" else row[c]).alias(c) for c in docs.columns if c != "lines_dropped"),
        F.coalesce(F.size(dropped), F.lit(0)).alias("lines_dropped"))
