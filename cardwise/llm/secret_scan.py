"""Find credentials in texts: a trigram index picks the texts that each rule has to read.

From every rule's regular expression follows which strings, and so which
trigrams, a match must contain.  Postings of those trigrams are intersected for
each alternative, and only the texts left over are searched.  A rule without
such trigrams searches every text.  Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.spans import NO_SPANS, find_spans, in_order


@dataclass(frozen=True)
class Rule:
    """``pattern`` has no capturing groups; ``valid`` tells whether a matched text counts."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = r"[A-Za-z0-9+/_.=-]+"

RULES = (
    Rule("assign", rf"{_NAMES}[\"']?\x20*[:=]\x20*[\"']?{_VALUE}",
         lambda m: F.char_length(F.regexp_extract(m, rf"^{_NAMES}[\"']?\x20*[:=]\x20*[\"']?({_VALUE})$", 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("repo_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ["assign", "access", "hex"]

#: Strings of one alternation that are told apart before they count as anything.
_MOST_STRINGS = 64


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings, of each of which a match contains at least one."""
    found: list[set[str]] = []

    def exact(items: Iterable) -> set[str] | None:
        """All strings that the items match, if they are few; what must occur otherwise goes to ``found``."""
        whole, run = True, {""}
        for kind, value in items:
            if kind is op.LITERAL:
                options = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                options = exact(value[3])
            elif kind is op.BRANCH:
                parts = [exact_only(b) for b in value[1]]
                options = set().union(*parts) if None not in parts else None
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                inner = exact_only(value[2])
                options = inner | {""} if inner is not None else None
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            else:
                options = None
            if options is None or len(options) * len(run) > _MOST_STRINGS:
                found.append(run)
                whole, run = False, {""}
            else:
                run = {a + b for a, b in product(run, options)}
        if not whole:
            found.append(run)
        return run if whole else None

    def exact_only(items: Iterable) -> set[str] | None:
        """As ``exact``; but what one branch must contain, a match need not."""
        mark = len(found)
        strings = exact(items)
        del found[mark:]
        return strings

    strings = exact(_parser.parse(pattern))
    return [s for s in (found if strings is None else [strings]) if all(len(x) > 2 for x in s)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of trigrams: a match contains all trigrams of one of them.

    Taken from the strings whose shortest is longest; empty if none has a trigram.
    """
    best = max(mandatory_strings(pattern), key=lambda s: min(map(len, s)), default=set())
    return sorted({frozenset(x[i: i + 3] for i in range(len(x) - 2)) for x in best}, key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Key and rule kinds (``kinds``) of the texts that may match a rule with trigrams.

    ``texts`` has ``key`` and ``text``; equal texts share a key, so that many
    copies of one text make one list of postings.
    """
    spark = texts.sparkSession
    queries = [(r.kind, n, len(grams), g) for r in rules for n, grams in enumerate(trigram_query(r.pattern)) for g in sorted(grams)]
    wanted = "|".join(sorted({"".join(f"\\x{{{ord(c):x}}}" for c in q[3]) for q in queries}))
    grams = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(f"(?i)(?=({wanted}))"), F.lit(1)), F.lower))
    postings = texts.select("key", F.explode(grams).alias("gram")).distinct()
    asked = spark.createDataFrame(queries, "kind string, alternative int, size int, gram string")  # as many rows as the rules have trigrams
    return (postings.join(F.broadcast(asked), "gram").groupBy("key", "kind", "alternative", "size").agg(F.count(F.lit(1)).alias("present"))
            .where("present = size").groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: all spans of all rules in each whole text, by start and then by rule.

    NULL and empty texts have none; a column ``secrets`` of the input is
    replaced, and repeated rows are searched like others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.drop("secrets").withColumn("__key", F.xxhash64(text))
    listed = {r.kind for r in rules if trigram_query(r.pattern)}
    if listed:
        found = candidates(docs.select(F.col("__key").alias("key"), text.alias("text")), rules)
        docs = docs.join(found.select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds")), "__key", "left")
    parts = []
    for r in rules:
        spans = find_spans(text, r.kind, r.pattern, r.valid)
        parts.append(F.when(F.array_contains("__kinds", r.kind), spans).otherwise(F.expr(NO_SPANS)) if r.kind in listed else spans)
    return docs.withColumn("secrets", in_order(F.concat(*parts), [r.kind for r in rules])).drop("__key", "__kinds")
