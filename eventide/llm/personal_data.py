"""Personal data in documents, and words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.
Words in the same document can reveal such an entity as well, such as the name at the head of a letter
with the address at its foot.  How much they do is
estimated from the whole corpus: for an entity that occurs in ``n`` of ``N`` documents, knowing
it is worth ``log(N / n)``; a word that occurs in ``m`` documents, ``k`` of
them with the entity, tells ``log(q * N / n)`` of that, where ``q`` is how likely
the entity is in a document with the word.  ``q`` is ``k / m``, drawn towards ``n / N`` by the weight of
``DOUBT`` documents, so that entities of a single document count as well, but less surely.
Words that tell at least the share ``disclosure`` are marked too.  If word and entity meet in a single text
only, any rare word would pass, so it must also look like a name or be part of an address.

Everything runs as DataFrame expressions.  Only texts with an entity are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.corpus import saved

# The patterns, in the order in which equal starts are listed.  Look-behinds and possessive
# repeats only save steps: a match can begin only where a run of its characters does,
# or where the last match has ended (\G).
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = "term"
# Documents that the overall share of an entity weighs in the estimate for one word.
DOUBT = 0.5
# Words that look like names: with a capital within a sentence, or in a script without capitals.
NAME = r"(?<!\p{L})(?:(?<=[^\s.!?][\x20\t]{0,3})\p{Lu}\p{L}*|\p{Lo}+)"
# Matches in one run of a list.
RUN = 256
SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def _luhn(number: Column) -> Column:
    """Whether the check digit of a number (digits only) is right."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(digits, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                        & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))
    number = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(number).between(12, 19) & _luhn(number)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (value, start, end); positions in code points.

    The matches are taken in runs of ``RUN``, since a list is copied whenever it grows.
    """
    pattern = F.lit(pattern)
    matched = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    none = F.expr("cast(array() as array<struct<value: string, start: int, end: int>>)")

    def places(found: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(found["gaps"], i))
            end = start + F.length(F.get(found["values"], i))
            match = F.struct(F.get(found["values"], i).alias("value"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

        def add_run(runs: Column, first: Column) -> Column:
            last = F.least(first + RUN, F.size(found["values"])) - 1
            run = F.aggregate(F.sequence(first, last), F.struct(F.element_at(runs, -1)["at"].alias("at"), none.alias("found")), add)
            return F.concat(runs, F.array(run))

        runs = F.aggregate(F.sequence(F.lit(0), F.size(found["values"]) - 1, F.lit(RUN)),
                           F.array(F.struct(F.lit(0).alias("at"), none.alias("found"))), add_run)
        return F.flatten(F.transform(runs, lambda run: run["found"]))

    # computed once per text, then read in the loops
    return F.when(F.regexp_like(text, pattern), F.get(F.transform(F.array(matched), places), 0)).otherwise(none)


def _spans(kind: str, found: Column) -> Column:
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case, without those inside e-mail addresses."""
    plain = F.lower(F.regexp_replace(text, F.lit(PATTERNS["email"]), F.lit(" ")))
    return F.filter(F.array_distinct(F.split(plain, r"\P{L}+")), lambda word: word != "")


def _names(text: Column, emails: Column) -> Column:
    """The distinct words that look like names, in lower case: by their capitals or as part of an address."""
    parts = F.flatten(F.transform(emails, lambda m: F.split(F.substring_index(m["value"], "@", 1), r"\P{L}+")))
    names = F.concat(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), parts)
    return F.filter(F.array_distinct(F.transform(names, F.lower)), lambda word: word != "")


def _disclosing(held: DataFrame, docs: DataFrame, disclosure: float) -> DataFrame:
    """(doc, word): the words of each document that give an entity in it away."""
    entities = held.select("doc", F.explode("entities").alias("entity"))
    # entities of the same documents tell the same, so each set of documents counts once
    sets = entities.groupBy("entity").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("set"))
    sets = entities.join(sets, "entity").select("doc", "set", "n").distinct()

    def marked(words: str, named: bool) -> Column:
        return F.transform(words, lambda word: F.struct(word.alias("word"), F.lit(named).alias("named")))

    words = held.select("doc", "text_hash", F.explode(F.concat(marked("names", True), marked("words", False))).alias("w"))
    words = words.groupBy("doc", "text_hash", "w.word").agg(F.bool_or("w.named").alias("named"))
    pairs = sets.join(words, "doc").where("named OR n > 1")
    together = pairs.groupBy("set", "n", "word").agg(
        F.count("*").alias("k"), (F.min("text_hash") < F.max("text_hash")).alias("repeated"))
    known = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("m"))
    total = docs.agg(F.count("*").alias("total"))
    share = F.col("n") / F.col("total")
    told = F.log((F.col("k") + DOUBT * share) / (F.col("m") + DOUBT) / share)
    revealing = together.join(known, "word").join(F.broadcast(total)).where(told >= disclosure * F.log((F.col("total") + 1) / F.col("n")))
    return pairs.join(revealing.select("set", "n", "word", "repeated"), ["set", "n", "word"]).where("named OR repeated").select("doc", "word").distinct()


def personal_data(docs: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash, ``base`` and ``spans``.

    Both are arrays of (start, rank, end, kind), sorted; ``base`` has the matches of the patterns,
    ``spans`` also the words that give an entity of the same document away.  Positions count
    code points from 0, the end exclusive.  Null and empty texts have no spans.  Rows that
    repeat an id are told apart by ``text_hash``; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    found = docs
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(kind, F.filter(_matches(F.col("text"), pattern), lambda m: _valid(kind, m["value"])))
    found = found.withColumn("entities", F.array_distinct(F.concat(*(
        F.transform(kind, lambda m: F.xxhash64(F.lit(kind), F.lower(m["value"]))) for kind in KINDS))))
    # only texts with an entity are needed again
    has_entity = F.size("entities") > 0
    found = saved(found.select(
        F.concat_ws(":", "doc_id", "text_hash").alias("doc"), "doc_id", "text_hash",
        F.array_sort(F.concat(*(_spans(kind, F.col(kind)) for kind in KINDS))).alias("base"), "entities",
        F.when(has_entity, F.col("text")).alias("text"), F.when(has_entity, _names(F.col("text"), F.col("email"))).alias("names")))
    held = found.where("text IS NOT NULL").dropDuplicates(["doc"]).withColumn("words", _words(F.col("text")))
    words = held.select("doc", F.explode(_matches(F.col("text"), f"{PATTERNS['email']}|\\p{{L}}+")).alias("m")).where("NOT contains(m.value, '@')")
    words = words.select("doc", F.lower("m.value").alias("word"), F.array("m").alias("m"))
    terms = words.join(_disclosing(held, docs, disclosure), ["doc", "word"]).groupBy("doc").agg(
        F.flatten(F.collect_list(_spans(TERM, F.col("m")))).alias("terms"))
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    return found.select("doc", "doc_id", "text_hash", "base").join(terms, "doc", "left").select(
        "doc_id", "text_hash", "base", F.array_sort(F.concat("base", F.coalesce("terms", none))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities generalised to their kind, such as ``<email>``, and revealing words removed.

    Of overlapping spans, the first one counts.
    """
    def add(state: Column, s: Column) -> Column:
        shown = F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), shown)
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), more.alias("out")))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
