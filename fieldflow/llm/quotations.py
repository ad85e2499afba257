"""Mail-style conversations without their quotations, in the order of their replies.

Replies repeat what they answer in lines that start with ``>``, one for each level. Quoted lines
and sentences are matched with the messages they come from, also if the lines were wrapped anew;
this tells what each message answers, and the quotations can go. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.operators.sequence import max_before, previous_row
from fieldflow.session import materialize

MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with; blanks may stand between them."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def passages(rows: DataFrame) -> DataFrame:
    """Lines and sentences of messages (``c``, ``t``, ``text``): ``(c, t, level, at, hash)``.

    Sentences run on over the ends of neighbouring lines of one level. ``at`` lists the lines a
    passage lies in; ``hash`` leaves out quotation marks, letter case and extra white space.
    """
    line = lambda x: F.struct(
        quote_level(x).alias("level"),
        F.trim(F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"[\s\x03-\x05]+", " ")).alias("plain"))
    rows = rows.select("c", "t", F.transform(F.split("text", r"\r?\n"), line).alias("lines"))
    # Character 3 starts a sentence and 5 a line within one; the line's number and 4 follow.
    rows = rows.withColumn("marked", F.expr(r"""array_join(transform(lines, (x, i) -> concat(
        if(i > 0 and x.plain <> '' and get(lines, i - 1).plain <> '' and get(lines, i - 1).level = x.level
           and not get(lines, i - 1).plain rlike '[.!?…]$', char(5), char(3)), i, char(4),
        regexp_replace(x.plain, '(?<=[.!?…]) ', concat(char(3), i, char(4))))), '')"""))
    return rows.withColumn("found", F.expr(r"""concat(
        transform(lines, (x, i) -> struct(array(i) as at, x.plain as plain)),
        transform(filter(split(marked, '\\x03'), s -> s <> ''), s -> struct(
            cast(regexp_extract_all(s, '(\\d+)\\x04', 1) as array<int>) as at,
            trim(regexp_replace(s, '\\x05?\\d+\\x04', ' ')) as plain)))""")) \
        .select("c", "t", F.explode(F.expr(
            "transform(filter(found, x -> x.plain <> ''), x -> struct("
            "get(lines, x.at[0]).level as level, x.at as at, xxhash64(lower(x.plain)) as hash))")).alias("x")) \
        .select("c", "t", "x.*")


def reading_order(answers: DataFrame) -> DataFrame:
    """Thread and place of messages ``(c, t, reply_to)``: ``(c, t, thread, place)``.

    A thread is named by the turn of its first message. Each message is followed by its replies,
    the earliest first, and each of them by its own. ``c`` and ``t`` are unique and not null, and
    replies come after what they answer.

    Every message is entered and, after its replies, left. These steps form one chain per
    thread; each round doubles how far every step sees, so that long threads take few rounds.
    """
    replies = answers.where("reply_to is not null")
    before = previous_row(replies, ["c", "reply_to"], ["t"], [], F.expr("t div 1000"), "before")
    # Step 2 t enters message t, step 2 t + 1 leaves it.
    entries = before.select("c", F.coalesce(F.col("before.t") * 2 + 1, F.col("reply_to") * 2).alias("step"),
                            (F.col("t") * 2).alias("entry"))
    steps = answers.select("c", F.explode(F.array(
        F.struct((F.col("t") * 2).alias("step"), (F.col("t") * 2 + 1).alias("next"), F.lit(1).cast("bigint").alias("ahead"),
                 F.lit(None).cast("bigint").alias("thread")),
        F.struct((F.col("t") * 2 + 1).alias("step"), (F.col("reply_to") * 2 + 1).alias("next"),
                 F.lit(0).cast("bigint").alias("ahead"), F.when(F.col("reply_to").isNull(), F.col("t")).alias("thread"))
    )).alias("x")).select("c", "x.*")
    steps = materialize(steps.join(entries, ["c", "step"], "left")
                        .withColumn("next", F.coalesce("entry", F.when(F.col("thread").isNull(), F.col("next"))))
                        .withColumn("thread", F.when(F.col("next").isNull(), F.col("thread"))).drop("entry"))
    while not (open_ := steps.where("next is not null")).isEmpty():
        seen = steps.select("c", F.col("step").alias("next"), F.col("next").alias("far"),
                            F.col("ahead").alias("more"), F.col("thread").alias("end"))
        moved = open_.drop("thread").join(seen, ["c", "next"]).select(
            "c", "step", F.col("far").alias("next"), (F.col("ahead") + F.col("more")).alias("ahead"),
            F.col("end").alias("thread"))
        steps = materialize(steps.where("next is null").unionByName(moved))
    entered = steps.where("step % 2 = 0").select("c", F.expr("step div 2").alias("t"), "thread", "ahead")
    sizes = entered.where("t = thread").select("c", "thread", F.col("ahead").alias("size"))
    return entered.join(sizes, ["c", "thread"]).select("c", "t", "thread", (F.col("size") - F.col("ahead")).alias("place"))


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text") -> DataFrame:
    """One row per message, with the turn it answers and its text without quotations.

    Returns the conversation, turn and role, ``reply_to``, ``thread`` and ``place``, ``n_quoted``
    (quoted lines with any text), ``n_linked`` (those of them with a passage found in an earlier
    message) and ``text``. A quoted line or sentence comes from the latest earlier message of its
    conversation that has it as its own. A message answers the source of most of its least
    deeply quoted passages, the latest on a tie. Sorting by conversation, ``thread`` (turn of its
    first message) and ``place`` (from 0) puts every reply behind what it answers, branch by
    branch. Null texts stay null; rows without conversation or turn are kept but linked with
    nothing. Rows that share a conversation and turn are taken as one message.
    """
    rows = messages.select(F.col(conversation).alias("c"), F.col(turn).cast("bigint").alias("t"),
                           F.col(role).alias("r"), F.col(text).alias("text"))
    known = rows.where("c is not null and t is not null")
    found = passages(known).groupBy("c", "t", "hash").agg(
        F.min("level").alias("own"), F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"),
        F.flatten(F.collect_list(F.when(F.col("level") > 0, F.col("at")))).alias("at")) \
        .withColumn("source", F.when(F.col("own") == 0, F.col("t")))
    linked = max_before(materialize(found), ["c", "hash"], "t", "source", F.expr("t div 1000"), "found") \
        .where("level is not null and found is not null")
    answers = linked.groupBy("c", "t", "level", "found") \
        .agg(F.count("*").alias("times"), F.flatten(F.collect_list("at")).alias("at")) \
        .groupBy("c", "t").agg(F.max(F.struct((-F.col("level")).alias("near"), "times", "found")).alias("top"),
                               F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("n_linked")) \
        .select("c", "t", F.col("top.found").alias("reply_to"), "n_linked")
    answers = materialize(known.select("c", "t").distinct().join(answers, ["c", "t"], "left"))
    answers = answers.join(reading_order(answers.drop("n_linked")), ["c", "t"])
    parts = F.split("text", r"\r?\n")
    quoted = F.filter(parts, lambda x: x.rlike(MARKS) & F.regexp_replace(x, MARKS, "").rlike(r"\S"))
    own = F.array_join(F.filter(parts, lambda x: ~x.rlike(MARKS)), "\n")
    return rows.join(answers, ["c", "t"], "left").select(
        F.col("c").alias(conversation), F.col("t").alias(turn), F.col("r").alias(role), "reply_to",
        "thread", "place", F.coalesce(F.size(quoted), F.lit(0)).alias("n_quoted"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        F.regexp_replace(own, r"^\s+|\s+$", "").alias(text))
