"""Find personal data: known formats, and identifiers that stand where those stand.

Four formats give the seeds.  The words before the seeds become lexical
patterns; patterns and the number-bearing words behind them form a graph in
which both are scored in turn: a pattern is as good as what it introduces, a
word as good as the patterns that introduce it.  Words behind good patterns are
identifiers of a format nobody wrote down.  Everything runs in Spark SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.numbering import stored
from cardwise.llm.spans import NO_SPANS, find_spans, in_order

BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_KIND = "context"

_LOCAL = "[A-Za-z0-9._%+-]"
#: A match begins where a run of its characters does, or where the last match ended: long runs are read once.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words with a digit, beginning where the word does.
NUMBERED_WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

#: Rounds of scoring, and what a pattern needs: distinct seeds behind it, and its final score.
ROUNDS, MIN_SEEDS, MIN_SCORE = 3, 5, 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    def value(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
    digits = F.regexp_extract_all(F.reverse(_digits(text)), F.lit("[0-9]"), F.lit(0))
    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)
    return F.when(F.char_length(_digits(text)).between(14, 19), total % 10 == 0).otherwise(False)


def format_spans(text: Column) -> Column:
    """Spans of the four known formats; each pattern runs only on texts with its rarest characters."""
    none = F.expr(NO_SPANS)
    return in_order(F.concat(
        F.when(F.contains(text, F.lit("@")), find_spans(text, "email", EMAIL)).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), find_spans(text, "ip", IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))).otherwise(none),
        F.when(text.rlike(r"[0-9][\x20-]?[0-9]"), find_spans(text, "card", CARD, _passes_luhn)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), find_spans(text, "phone", PHONE, lambda m: F.char_length(_digits(m)).between(10, 15))).otherwise(none),
    ), BASE_KINDS)


def _context(text: Column, start: Column) -> Column:
    """The two words before a position, lower case; empty at the start of a text."""
    before = F.substring(text, F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80)))
    return F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s+$", 1))


def _run_ends(text: Column, words: Column) -> Column:
    """For each number-bearing word, where the groups that go on right behind it end, one space apart.

    Punctuation at the end of a group ends the run.
    """
    def add(done: Column, s: Column) -> Column:
        close = (s["end"] + 1 == done["start"]) & s["text"].rlike(r"[\p{L}\p{N})\]/-]$")
        goes_on = F.when(close, F.substring(text, s["end"] + 1, F.lit(1)) == " ").otherwise(False)
        end = F.when(goes_on, F.element_at(done["ends"], -1)).otherwise(s["end"])
        return F.struct(s["start"].alias("start"), F.concat(done["ends"], F.array(end)).alias("ends"))
    none = F.struct(F.lit(-1).alias("start"), F.expr("cast(array() as array<int>)").alias("ends"))
    return F.reverse(F.aggregate(F.reverse(words), none, add)["ends"])


def score_patterns(pairs: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE) -> DataFrame:
    """Patterns worth following, from rows of ``pattern``, ``word`` and ``seed`` (whether the word has a known format).

    Seeds score 1 throughout.  A pattern scores the sum of its distinct words'
    scores over their number plus one; another word, the chance that any of its
    patterns is right.
    """
    edges = stored(pairs.groupBy("pattern", "word").agg(F.max("seed").alias("seed")), "pattern-words")
    support = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(F.col("seeds") >= min_seeds)
    edges = edges.join(support.select("pattern"), "pattern")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for n in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("good"))
        if n < rounds - 1:
            linked = edges.join(patterns, "pattern")
            words = linked.groupBy("word").agg((1 - F.exp(F.sum(F.log1p(-F.col("good"))))).alias("likely"))
            scored = edges.join(words, "word").select("pattern", "word", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("likely")).alias("score"))
    return patterns.where(F.col("good") >= min_score).select("pattern")


def find_personal_data(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Spans of personal data in every whole text (``personal``), beside the columns ``keep``.

    Kinds are ``email``, ``ip``, ``card``, ``phone``, and ``context`` for what
    only its surroundings give away, with all number-bearing groups that follow; by start, then in this order.  NULL and
    empty texts have none.  Rows are kept one by one, repeated ones too.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = docs.select(*keep, text.alias("__text"), format_spans(text).alias("__base"))
    words = F.when(F.col("__text").rlike("[0-9]"), find_spans(F.col("__text"), CONTEXT_KIND, NUMBERED_WORD)).otherwise(F.expr(NO_SPANS))
    placed = lambda s, end: F.struct(s.alias("span"), _context(F.col("__text"), s["start"]).alias("pattern"), end.alias("end"))
    apart = lambda s: ~F.exists("__base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = spans.withColumn("__words", words).withColumn("__words", F.filter("__words", apart))
    found = stored(spans.select(
        *keep, F.monotonically_increasing_id().alias("__row"), "__base", F.transform("__base", lambda s: placed(s, s["end"])).alias("__seeds"),
        F.zip_with("__words", _run_ends(F.col("__text"), F.col("__words")), placed).alias("__others")), "personal")

    def pairs(column: str, seed: bool) -> DataFrame:
        return found.select("__row", F.explode(column).alias("x")).select(
            "__row", "x.pattern", "x.span", "x.end", F.lower("x.span.text").alias("word"), F.lit(seed).alias("seed")).where("pattern != ''")

    others = pairs("__others", False)
    good = score_patterns(pairs("__seeds", True).unionByName(others).select("pattern", "word", "seed"))
    more = (others.join(good, "pattern").groupBy("__row", "end").agg(F.min("span.start").alias("start"))
            .groupBy("__row").agg(F.collect_list(F.struct("start", "end")).alias("__more")))

    def whole(s: Column) -> Column:
        groups = F.filter("__others", lambda o: (o["span"]["start"] >= s["start"]) & (o["span"]["end"] <= s["end"]))
        text = F.array_join(F.transform(groups, lambda o: o["span"]["text"]), " ")
        return F.struct(F.lit(CONTEXT_KIND).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), text.alias("text"))

    context = F.coalesce(F.transform("__more", whole), F.expr(NO_SPANS))
    personal = in_order(F.concat("__base", context), [*BASE_KINDS, CONTEXT_KIND])
    return found.join(more, "__row", "left").select(*keep, personal.alias("personal"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets, also where one reaches beyond another that it overlaps."""
    def cut(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        step = F.struct(s["end"].alias("at"), F.concat(done["text"], gap, F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("text"))
        return F.when(s["end"] > done["at"], step).otherwise(done)
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))
