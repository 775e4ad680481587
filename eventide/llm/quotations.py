"""Conversations in reply order, rebuilt from the passages that messages quote.

Lines that begin with ``>`` are quoted; every further ``>`` quotes a quotation.  Neighbouring lines
of one level form a passage.  Its runs of ``RUN`` words are hashed in a normalised form and looked up among
the passages that earlier messages of the conversation wrote themselves, so a quotation is found
even if its lines were wrapped anew.  A message answers the one from which most of its
directly quoted text stems.

The messages of a conversation are shuffled once, as texts, which are smaller than their hashes, and
the lookup takes place where they meet.  Only a very long conversation is looked up by shuffled hashes,
in order and in pieces, so neither it nor a phrase that is often repeated meets one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import saved
from eventide.llm.texts import BYTE_VALUES, blocks, mix, shingles, span_hashes, whole_groups, word_spans
from eventide.operators.ordered import Spec, keyed_running, piece_of

# Messages of a conversation that may meet in one task, and how many a task takes at once.
MESSAGES, ROWS = 1 << 12, 1 << 11
# Turns of one conversation that a task reads in one piece.
PIECE = 1 << 16
# Words that are hashed together; a line with fewer counts as a whole.
RUN = 4
MARKS = r"^[ \t]*(?:>[ \t]?)+"
MARK, LINE_END = ord(">"), 0x0A
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09]] = True
WORD = ~BLANK
WORD[[0x0D, LINE_END]] = False


def _level(line: Column) -> Column:
    """How many quotation marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def _normalised(line: Column) -> Column:
    """A line without marks, with single blanks and in lower case."""
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"[ \t\r]+", " ")))


def _hashed_parts(messages: DataFrame) -> DataFrame:
    """conv_id, turn, level, size and hash of each run of words, and of each short line, of every passage."""
    message = ["conv_id", "turn", "copy"]
    text = F.coalesce("text", F.lit(""))
    lines = messages.where("turn IS NOT NULL").select("conv_id", "turn", F.xxhash64(text).alias("copy"), F.posexplode(F.split(text, "\n", -1)).alias("line", "value"))
    words = F.filter(F.split(_normalised(F.col("value")), " "), lambda word: word != "")
    lines = lines.select(*message, "line", _level(F.col("value")).alias("level"), words.alias("words"))
    order = Window.partitionBy(*message).orderBy("line")
    changes = F.coalesce(F.lag("level").over(order) != F.col("level"), F.lit(False)).cast("int")
    passages = lines.withColumn("change", changes).withColumn("passage", F.sum("change").over(order))
    passages = passages.groupBy(*message, "passage", "level").agg(F.sort_array(F.collect_list(F.struct("line", "words")))["words"].alias("lines"))
    whole = F.flatten("lines")
    runs = F.when(F.size(whole) >= RUN, F.transform(F.sequence(F.lit(1), F.size(whole) - RUN + 1), lambda i: F.slice(whole, i, RUN)))
    short = F.filter("lines", lambda line: (F.size(line) > 0) & (F.size(line) < RUN))
    parts = passages.select("conv_id", "turn", "level", F.explode(F.concat(F.coalesce(runs, F.expr("cast(array() as array<array<string>>)")), short)).alias("part"))
    key = F.array_join("part", " ")
    return parts.select("conv_id", "turn", "level", F.length(key).alias("size"), F.xxhash64(key).alias("hash"))


def quoted_parts(messages: DataFrame) -> DataFrame:
    """The parts of each quoted passage with the latest earlier message of the conversation that wrote them.

    ``messages`` has conv_id, turn and text; the result conv_id, turn, level, size and
    source_turn, which is null if no earlier message has the part.
    """
    # a message's quotations come before its own text, so that it cannot quote itself
    order = F.struct("turn", (F.col("level") == 0).alias("own"))
    found = keyed_running(_hashed_parts(messages), ["conv_id", "hash"], order, piece_of("turn", PIECE), [
        Spec("source_turn", "last_nonnull_before", F.when(F.col("level") == 0, F.col("turn")))])
    return found.where("level > 0").withColumn(
        "source_turn", F.when(F.col("source_turn") < F.col("turn"), F.col("source_turn"))).drop("hash")


def _threads(replies: DataFrame) -> DataFrame:
    """First message and depth for each message, from its link to the one it answers.

    Every step doubles the distance covered, so a chain of ``n`` replies takes ``log n`` steps.
    """
    state = saved(replies.select("conv_id", "turn", F.col("reply_to").alias("up"),
                                 F.when(F.col("reply_to").isNotNull(), 1).otherwise(0).alias("depth"),
                                 F.coalesce("reply_to", "turn").alias("thread")))
    while not state.where("up IS NOT NULL").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("thread").alias("top"))
        state = saved(state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "turn", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("top", "thread").alias("thread")))
    return state.select("conv_id", "turn", "thread", "depth")


def _own_text() -> Column:
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: _level(line) == 0)
    return F.btrim(F.array_join(own, "\n"), F.lit("\n")).alias("text")


def _in_pieces(messages: DataFrame) -> DataFrame:
    """``reply_order`` for conversations of any length."""
    placed = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    votes = (quoted_parts(placed).where("level = 1 AND source_turn IS NOT NULL")
             .groupBy("conv_id", "turn", "source_turn").agg(F.sum("size").alias("size"))
             .groupBy("conv_id", "turn").agg(F.max(F.struct("size", "source_turn"))["source_turn"].alias("quoted")))
    turns = keyed_running(placed.select("conv_id", "turn").distinct(), ["conv_id"], F.col("turn"),
                          piece_of("turn", PIECE), [Spec("before", "prev", "turn")])
    replies = saved(turns.join(votes, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", F.coalesce("quoted", "before").alias("reply_to")))
    threads = replies.join(_threads(replies), ["conv_id", "turn"])
    return (messages.join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "reply_to", "role", _own_text()))


def _lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, levels, marks) of the lines in ``data``, which ends with a line end; ``marks`` are the places of the
    quotation marks."""
    starts = np.append(0, np.flatnonzero(data == LINE_END)[:-1] + 1)
    levels, marks = np.zeros(len(starts), np.int64), [np.zeros(0, np.int64)]
    solid = np.flatnonzero(~BLANK[data])
    at = solid[np.searchsorted(solid, starts)]
    quoted = np.flatnonzero(data[at] == MARK)
    at = at[quoted]
    while len(quoted):
        levels[quoted] += 1
        marks.append(at)
        at = at + 1
        at = at + BLANK[data[at]]
        more = data[at] == MARK
        quoted, at = quoted[more], at[more]
    return starts, levels, np.concatenate(marks)


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, level, size, hash) of each run of words, and of each short line, of every passage of lower-case texts."""
    for first, _, data, offsets in blocks(texts):
        data = np.insert(data, offsets[1:], LINE_END)
        offsets = offsets + np.arange(len(offsets))
        starts, levels, marks = _lines(data)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        passages = np.cumsum((np.diff(rows, prepend=0) != 0) | (np.diff(levels, prepend=levels[0]) != 0))
        data[marks] = 0x20
        begins, ends, _ = word_spans(data, np.array([0, len(data)]), WORD)
        lines = np.searchsorted(starts, begins, side="right") - 1
        hashes = span_hashes(data, begins, ends, BYTE_VALUES)
        letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        in_line, in_passage = np.bincount(lines, minlength=len(starts)), np.bincount(passages[lines], minlength=passages[-1] + 1)
        for groups, counts, chosen in ((passages[lines], in_passage, in_passage >= RUN), (lines, in_line, in_line < RUN)):
            words = np.flatnonzero(chosen[groups])
            counts = counts[chosen]
            keys, cuts = shingles(hashes[words], np.append(0, np.cumsum(counts)), RUN)
            runs = np.diff(cuts)
            at = np.arange(len(keys)) + np.repeat(np.cumsum(counts) - counts - cuts[:-1], runs)
            length = np.repeat(np.minimum(counts, RUN), runs)
            widths = np.append(0, np.cumsum(letters[ends[words]] - letters[begins[words]]))
            line = lines[words[at]]
            yield first + rows[line], levels[line], widths[at + length] - widths[at] + length - 1, keys


def _answered(texts: pa.Array, turns: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each turn, the earlier one of its conversation from which most of its directly quoted text stems, or -1.

    ``turns`` numbers the turns of all conversations in order, one number for each text; ``groups`` has the
    conversation of each turn.
    """
    own, quoted = [], []
    for rows, levels, sizes, keys in _parts(texts):
        turn = turns[rows]
        keys = mix(keys + groups[turn].astype(np.uint64))
        own.append((keys[levels == 0], turn[levels == 0]))
        quoted.append((keys[levels == 1], turn[levels == 1], sizes[levels == 1]))
    answered = np.full(len(groups), -1)
    keys, turn, sizes = (np.concatenate(x) for x in zip(*quoted))
    if not len(keys):
        return answered
    known, part = np.unique(keys, return_inverse=True)
    keys, source = (np.concatenate(x) for x in zip(*own))
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    same = known[place] == keys
    written = np.append(-1, np.unique(place[same] * len(groups) + source[same]))
    # the latest turn before the quoting one that wrote the part itself
    latest = written[np.searchsorted(written, part * len(groups) + turn) - 1]
    found = (latest >= 0) & (latest // len(groups) == part)
    pairs, vote = np.unique(turn[found] * len(groups) + latest[found] % len(groups), return_inverse=True)
    turn, source = np.divmod(pairs, len(groups))
    order = np.lexsort((source, np.bincount(vote, sizes[found], len(pairs)), turn))
    answered[turn[order]] = source[order]
    return answered


def _replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add thread, depth and reply_to to the sorted messages of whole conversations."""
    for table in whole_groups(batches, ["conversation"], ROWS):
        placed = np.flatnonzero(table["placed"].to_numpy())
        thread, depth, reply = np.zeros(len(table), np.int64), np.zeros(len(table), np.int32), np.zeros(len(table), np.int64)
        alone, first = np.ones(len(table), dtype=bool), np.ones(len(table), dtype=bool)
        if len(placed):
            rows = table.select(["conversation", "turn", "folded"]).take(placed)
            names, values = rows["conversation"].to_numpy(), rows["turn"].to_numpy()
            opens = np.append(True, names[1:] != names[:-1])
            new = opens | np.append(True, values[1:] != values[:-1])
            turns, groups = np.cumsum(new) - 1, np.cumsum(opens)[new]
            before = np.where(opens[new], -1, np.arange(len(groups)) - 1)
            answered = _answered(rows["folded"], turns, groups)
            answered = np.where(answered < 0, before, answered)
            # every step doubles the distance covered
            top, steps = np.where(answered < 0, np.arange(len(groups)), answered), (answered >= 0).astype(np.int32)
            while (top[top] != top).any():
                top, steps = top[top], steps + steps[top]
            alone[placed], first[placed] = False, answered[turns] < 0
            values = values[new]
            thread[placed], depth[placed], reply[placed] = values[top][turns], steps[turns], values[answered][turns]
        found = table.select(["conv_id", "turn", "role", "text"])
        for name, column in (("thread", pa.array(thread, mask=alone)), ("depth", pa.array(depth)), ("reply_to", pa.array(reply, mask=first))):
            found = found.append_column(name, column)
        yield from found.to_batches(max_chunksize=ROWS)


def _gathered(messages: DataFrame) -> DataFrame:
    """``reply_order`` for conversations of at most ``MESSAGES`` messages."""
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    conversation = F.when(placed, F.xxhash64("conv_id")).otherwise(F.xxhash64("conv_id", "turn", "text"))
    rows = messages.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select(
        "*", F.lower("text").alias("folded"), placed.alias("placed"), conversation.alias("conversation"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema)
    return rows.mapInArrow(_replies, f"{types}, thread long, depth int, reply_to long").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "depth", "turn", "reply_to", "role", _own_text())


def reply_order(messages: DataFrame) -> DataFrame:
    """Per row of ``messages``: conv_id, thread, depth, turn, reply_to, role and text without quotations.

    ``thread`` is the turn that began a chain of replies and ``depth`` the number of messages
    between; ordered by (conv_id, thread, turn), every message follows the one that it answers.
    A message that quotes nothing known answers the turn before it, the first one nothing.  Of
    equally quoted messages the latest is answered.  Rows that repeat a turn share its place; rows
    with a null conversation or turn stand alone.  Null texts are empty.
    """
    messages = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    long = saved(messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id").count()
                 .where(F.col("count") > MESSAGES).select("conv_id"))
    if long.isEmpty():
        return _gathered(messages)
    return _gathered(messages.join(long, "conv_id", "left_anti")).unionByName(
        _in_pieces(messages.join(long, "conv_id", "left_semi")))
