"""Link quoted passages to the messages they come from.

Mail and forum replies repeat what they answer behind ``>`` marks, one per level.
Every line, every paragraph and every whole level of a message is normalised and
hashed, so a quote may be wrapped at another width and interrupted by answers; quoted
hashes are joined to the first message of the conversation that wrote them as
its own text.  The links give each message the one it replies to, and so threads
in reply order, with the quotes taken out.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.session import ensure_checkpoint_dir

MARKS = r"^((?:[ \t]*>)+)"
ATTRIBUTION = r"(?i)(wrote|writes|schrieb|écrit|escribió)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as (level, line) without marks; lines that only announce a quote are left out."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))
    following = F.zip_with(lines, F.slice(F.split(text, "\n"), 2, 1 << 30), lambda x, after: F.struct(
        x["level"].alias("level"), x["line"].alias("line"),
        F.length(F.regexp_replace(F.regexp_extract(after, MARKS, 1), r"[^>]", "")).alias("after")))
    own = F.filter(following, lambda x: ~(x["line"].rlike(ATTRIBUTION) & (F.coalesce(x["after"], F.lit(0)) > x["level"])))
    return F.transform(own, lambda x: F.struct(x["level"].alias("level"), x["line"].alias("line")))


def normalized(text: Column) -> Column:
    """Lower-cased letters and digits, everything else one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def normal_lines(lines: Column) -> Column:
    """(level, blank, letters) of each line: whether it is blank, and its normalised text."""
    return F.transform(lines, lambda x: F.struct(
        x["level"].alias("level"), (~x["line"].rlike(r"\S")).alias("blank"), normalized(x["line"]).alias("letters")))


def joined(lines: Column) -> Column:
    """The normalised text of several lines together."""
    return F.array_join(F.filter(F.transform(lines, lambda x: x["letters"]), lambda t: t != ""), " ")


def paragraphs(lines: Column) -> Column:
    """(level, letters) of each unbroken run of several lines of one level, joined; blank lines end a run."""
    line = lambda i: F.get(lines, i)
    bounds = F.filter(F.sequence(F.lit(0), F.size(lines)), lambda i: (i == 0) | (i == F.size(lines)) | line(i)["blank"]
                      | line(i - 1)["blank"] | (line(i)["level"] != line(i - 1)["level"]))
    runs = F.zip_with(bounds, F.slice(bounds, 2, F.size(lines) + 1), lambda a, b: F.struct(a.alias("at"), (b - a).alias("n")))
    return F.transform(F.filter(runs, lambda r: r["n"] > 1), lambda r: F.struct(
        line(r["at"])["level"].alias("level"), joined(F.slice(lines, r["at"] + 1, r["n"])).alias("letters")))


def passages(lines: Column) -> Column:
    """(level, letters, hash) of each line, of each paragraph and of each level as a whole."""
    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    whole = F.transform(levels, lambda level: F.struct(
        level.alias("level"), joined(F.filter(lines, lambda x: x["level"] == level)).alias("letters")))
    single = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), x["letters"].alias("letters")))
    return F.transform(F.filter(F.concat(single, paragraphs(lines), whole), lambda x: x["letters"] != ""), lambda x: F.struct(
        x["level"].alias("level"), F.length(x["letters"]).alias("letters"), F.xxhash64(x["letters"]).alias("hash")))


def reply_links(parts: DataFrame) -> DataFrame:
    """conv_id, turn and ``reply_to``, the earlier turn whose text the message quotes.

    ``parts`` holds the passages of all messages.  The outermost quote decides, then the
    longest passage, then the latest turn.
    """
    sources = (parts.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("source")))
    return (parts.where("level > 0").join(sources, ["conv_id", "hash"]).where("source < turn")
            .groupBy("conv_id", "turn")
            .agg(F.max(F.struct(-F.col("level"), "letters", "source")).alias("best"))
            .select("conv_id", "turn", F.col("best.source").alias("reply_to")))


def threads(replies: DataFrame) -> DataFrame:
    """conv_id, turn, ``thread`` (the first turn of its chain of replies) and ``depth`` for linked messages.

    Each round the messages that have not met the start of their thread look as
    far up again as they have seen, so the rounds grow with the logarithm of the
    longest chain and soon concern long chains alone.
    """
    climbing = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")).checkpoint()
    seen, settled = climbing, None
    while True:
        above = seen.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"),
                            F.col("depth").alias("more"))
        after = climbing.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved")).checkpoint()
        climbing, ended = after.where("moved").drop("moved"), after.where("not moved").drop("moved")
        settled = ended if settled is None else settled.unionByName(ended)
        if climbing.isEmpty():
            return settled
        seen = settled.unionByName(climbing)


def link_quotes(conversations: DataFrame) -> DataFrame:
    """Messages in reply order, without quotes.

    Returns conv_id, thread, depth, turn, reply_to, role and text, sorted by
    these: a thread begins with a message that quotes no earlier one, and a reply
    follows what it answers.  Quotes are taken out of replies; a message that quotes
    nothing of its conversation keeps its text as it is, marks included.  A missing text
    stays missing; a message without a turn is a thread of its own; repeated rows stay.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    messages = conversations.select("conv_id", "turn", "role", "text")
    # columns of their own, so that every line is parsed once
    parts = (messages.select("conv_id", "turn", quoted_lines(F.col("text")).alias("lines"))
             .select("conv_id", "turn", normal_lines(F.col("lines")).alias("lines"))
             .select("conv_id", "turn", F.inline(passages(F.col("lines")))).checkpoint())
    replies = reply_links(parts).checkpoint()
    own = F.filter(quoted_lines(F.col("text")), lambda x: x["level"] == 0)
    out = (messages.join(replies, ["conv_id", "turn"], "left").join(threads(replies), ["conv_id", "turn"], "left")
           .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                   "turn", "reply_to", "role",
                   F.when(F.col("reply_to").isNull(), F.col("text"))
                   .otherwise(F.array_join(F.transform(own, lambda x: x["line"]), "\n")).alias("text")))
    order = ["conv_id", "thread", "depth", "turn"]
    return out.repartitionByRange(*order).sortWithinPartitions(*order)
