"""Finds personal identifiers by their form, and unseen ones by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are known by their
form.  They serve as seeds: the two words before them are lexical patterns, and
patterns and the things that follow them form a graph.  In turns, a pattern is
scored by the share of known identifiers among all distinct things it precedes,
ordinary words included, and codes that follow a trusted pattern become known
themselves.

Everything here is a Spark SQL expression or DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import free_name, row_key, stored

KINDS = ("email", "ip", "card", "phone", "other")
#: A match can only begin where a run of its first characters begins or the last match ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have for a form to be looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: A whole word with a digit in it.
NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
LEAST_CODE = 5  # characters; shorter ones are mostly plain numbers
MARKS = r"[^\p{L}\p{N}\s]"
CONTEXT = 60  # characters before a match that mostly hold its context
BLOCK = 512
PART = 64  # one text in so many is looked at first, to rule out frequent word pairs
NO_SPANS = "array<struct<start:bigint,kind:int,end:bigint,said:string,before:string>>"


def _context(gap: Column) -> Column:
    """The end of the text before a match, with at least the whole words of its pattern."""
    near = F.right(gap, F.lit(CONTEXT))
    whole = (F.length(gap) <= CONTEXT) | near.rlike(r"\s\S+\s+\S+\s+\S+\s*$")
    return F.when(whole, near).otherwise(F.regexp_extract(gap, rf"(?<!\S)\S++\s++\S++(?:\s++{MARKS}*+)?$", 0))


def _totals_before(lengths: Column) -> Column:
    """For each element, the sum of those before it; in blocks, as growing an array copies it."""
    zero = F.lit(0).cast("long")

    def total(block: Column) -> Column:
        start = F.struct(zero.alias("total"), F.array().cast("array<bigint>").alias("seen"))
        return F.aggregate(
            block, start, lambda s, n: F.struct((s["total"] + n).alias("total"), F.concat(s["seen"], F.array(s["total"])).alias("seen"))
        )

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda i: total(F.slice(lengths, i * BLOCK + 1, F.lit(BLOCK))))
    start = F.struct(zero.alias("total"), F.array().cast("array<array<bigint>>").alias("seen"))
    joined = F.aggregate(
        blocks,
        start,
        lambda s, b: F.struct(
            (s["total"] + b["total"]).alias("total"),
            F.concat(s["seen"], F.array(F.transform(b["seen"], lambda n: n + s["total"]))).alias("seen"),
        ),
    )
    return F.flatten(joined["seen"])


def _with_matches(rows: DataFrame, name: str, form: str, hint: str, kind: int) -> DataFrame:
    """``rows`` with a column ``name`` of all matches of ``form`` in ``text``.

    Each has its place, counted in code points, and what stands just before it.
    """
    said, gaps, before = f"{name}_said", f"{name}_gaps", f"{name}_before"
    rows = rows.withColumn(said, F.when(F.col("text").rlike(hint), F.regexp_extract_all("text", F.lit(form), F.lit(0))))
    pieces = F.transform(F.split("text", form, -1), lambda g: F.struct(F.length(g).alias("size"), _context(g).alias("end")))
    rows = rows.withColumn(gaps, F.when(F.size(said) > 0, pieces))
    lengths = F.transform(said, lambda m, i: (F.get(gaps, i)["size"] + F.length(m)).cast("long"))
    rows = rows.withColumn(before, F.when(F.size(said) > 0, _totals_before(lengths)))

    def placed(match: Column, i: Column) -> Column:
        start = F.get(before, i) + F.get(gaps, i)["size"]
        return F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(match)).alias("end"),
            match.alias("said"), F.get(gaps, i)["end"].alias("before"),
        )

    found = F.when(F.size(said) > 0, F.transform(said, placed)).cast(NO_SPANS)
    return rows.withColumn(name, F.coalesce(found, F.array().cast(NO_SPANS))).drop(said, gaps, before)


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: Column, said: Column) -> Column:
    """Whether a match of a form is an identifier of that kind."""
    digits = F.regexp_replace(said, "[^0-9]", "")
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == KINDS.index("ip"), said.rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(kind == KINDS.index("card"), F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == KINDS.index("phone"), F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _mentions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row, key, id, known, codes``: the identifiers known by form, and other words with digits, of each document.

    A word that a known identifier begins in, or that begins in one, is not another thing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("key", row_key("id", "text"))
    for kind, form in FORMS.items():
        rows = _with_matches(rows, kind, form, HINTS[kind], KINDS.index(kind))
    rows = _with_matches(rows, "codes", NUMBERED, "[0-9]", KINDS.index("other"))
    known = F.array_sort(F.filter(F.concat(*FORMS), lambda s: _holds(s["kind"], s["said"])))
    rows = rows.select("id", "key", known.alias("known"), "codes").withColumn("all", F.array_sort(F.concat("known", "codes")))

    def apart(s: Column, i: Column) -> Column:
        last, after = F.get("all", i - 1), F.get("all", i + 1)
        return (s["kind"] == KINDS.index("other")) & ~F.coalesce(last["end"] > s["start"], F.lit(False)) & ~F.coalesce(after["start"] < s["end"], F.lit(False))

    rows = rows.select("id", "key", "known", F.when(F.size("known") > 0, F.filter("all", apart)).otherwise(F.col("codes")).alias("codes"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "mentions")


def _ordinary_followers(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, ordinary``: how many different words without a digit, other than e-mail addresses, follow each pattern."""
    words = F.split(F.lower("text"), r"\s+")
    threes = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"), F.slice(words, 3, F.size(words)).alias("word"))
    rows = texts.where(F.size(words) > 2).select(F.inline(threes).alias("a", "b", "word"))
    rows = rows.where("word <> ''").select(F.concat_ws(" ", "a", "b").alias("pattern"), "word").join(patterns, "pattern", "left_semi")
    rows = rows.where(~F.col("word").rlike("[0-9]") & ~F.col("word").rlike(FORMS["email"]))
    return rows.select("pattern", _bare(F.col("word")).alias("word")).distinct().groupBy("pattern").agg(F.count("*").alias("ordinary"))


def _trusted(links: DataFrame, seeds: DataFrame, rounds: int, least_known: int, least_share: float) -> DataFrame:
    """``pattern, things`` of every pattern that precedes known things almost only, out of ``things`` different ones."""
    scores = seeds
    for _ in range(rounds):
        patterns = links.join(scores, "thing").groupBy("pattern", "things").agg(F.sum("score").alias("sure"))
        patterns = patterns.where((F.col("sure") >= least_known) & (F.col("sure") >= least_share * F.col("things")))
        reached = links.join(patterns.drop("things"), "pattern").groupBy("thing").agg(F.max(F.col("sure") / F.col("things")).alias("score"))
        scores = seeds.union(reached).groupBy("thing").agg(F.max("score").alias("score"))
    return patterns.select("pattern", "things")


def _trusted_patterns(texts: DataFrame, mentions: DataFrame, rounds: int, least_known: int, least_share: float) -> DataFrame:
    """The ``pattern`` of every context that precedes identifiers almost only.

    Ordinary words can only lower a score, so they are counted just for the patterns that would be
    trusted without them.  Of these, frequent word pairs are followed by so many that a small part of the texts
    is enough to rule them out for good; only what is left is looked for in all texts.
    """

    def things(column: str, known: bool) -> DataFrame:
        spans = mentions.select(F.explode(column).alias("s")).select(_pattern(F.col("s.before")).alias("pattern"), _bare(F.lower("s.said")).alias("thing"))
        return spans.where("pattern <> ''").distinct().withColumn("known", F.lit(float(known)))

    links = stored(things("known", True).union(things("codes", False)).groupBy("pattern", "thing").agg(F.max("known").alias("known")), "contexts")
    seeds = links.where("known > 0").select("thing", F.col("known").alias("score")).distinct()
    frequent = links.groupBy("pattern").agg(F.count("*").alias("things")).where(F.col("things") >= least_known)
    links = stored(links.drop("known").join(frequent, "pattern"), "frequent-contexts")
    likely = stored(_trusted(links, seeds, rounds, least_known, least_share), "likely-contexts")
    some = _ordinary_followers(texts.where(F.pmod(F.xxhash64("text"), F.lit(PART)) == 0), likely.select("pattern"))
    spoilt = some.join(likely, "pattern").where((F.col("things") + F.col("ordinary")) * least_share > F.col("things"))
    likely = stored(likely.join(spoilt, "pattern", "left_anti"), "likely-contexts")
    ordinary = _ordinary_followers(texts, likely.select("pattern"))
    counted = likely.join(ordinary, "pattern", "left").select("pattern", (F.col("things") + F.coalesce("ordinary", F.lit(0))).alias("things"))
    links = stored(links.drop("things").join(counted, "pattern"), "counted-contexts")
    return _trusted(links, seeds, rounds, least_known, least_share).select("pattern")


def _bare(word: Column) -> Column:
    """A word without the marks around it."""
    return F.regexp_replace(word, rf"^{MARKS}++|(?<!{MARKS}){MARKS}++$", "")


def _pattern(before: Column) -> Column:
    """The last two words before a match and the marks that open it, in lower case; none if there are fewer."""
    return F.lower(F.regexp_replace(F.regexp_extract(before, rf"(?<!\S)(\S+\s+\S+)(?:\s+{MARKS}*)?$", 1), r"\s+", " "))


def identifiers(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rounds: int = 3, least_known: int = 5, least_share: float = 0.8
) -> DataFrame:
    """``key, id, known, spans`` of every row of ``docs``.

    ``known`` holds the identifiers with a known form and ``spans`` all of them, each
    as ``(start, kind, end)``: ``kind`` numbers ``KINDS``, places count code points and
    ends are exclusive.  Known ones are the leftmost non-overlapping matches of each
    form that pass its check.  Others (kind ``other``) follow a pattern that precedes at
    least ``least_known`` different known identifiers, which make up ``least_share`` of all
    different things it precedes, ordinary words included, and do not overlap a known one.
    They are whole words with a digit and at least ``LEAST_CODE`` characters, without the marks around them.  Words without a
    digit are never taken, as some ordinary ones follow trusted patterns too.  Empty and
    null texts have no spans.
    """
    mentions = _mentions(docs, id_column, text_column)
    trusted = _trusted_patterns(docs.select(F.col(text_column).alias("text")), mentions, rounds, least_known, least_share)
    codes = mentions.select("row", F.explode("codes").alias("s")).withColumn("pattern", _pattern(F.col("s.before")))
    start = F.col("s.start") + F.length(F.regexp_extract("s.said", f"^{MARKS}*", 0))
    codes = codes.withColumn("s", F.col("s").withField("start", start).withField("end", start + F.length(_bare(F.col("s.said")))))
    codes = codes.where(F.col("s.end") - F.col("s.start") >= LEAST_CODE)
    found = codes.join(trusted, "pattern").groupBy("row").agg(F.collect_list("s").alias("found"))
    apart = F.filter("found", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"])))
    spans = F.when(F.col("found").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", apart)))
    short = lambda column: F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return mentions.join(found, "row", "left").select("key", "id", short(F.col("known")).alias("known"), short(spans).alias("spans"))


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every identifier in its text replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced together, under the name of the first.  All rows and columns stay.
    """
    columns, key, found = docs.columns, free_name(docs, "key"), free_name(docs, "spans")
    spans = identifiers(docs, id_column, text_column).where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    spans = spans.select(F.col("key").alias(key), F.col("spans").alias(found))
    text, names = F.col(text_column), F.array(*map(F.lit, KINDS))

    def put(state: Column, s: Column) -> Column:
        between = F.substr(text, (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))
        said = F.concat(state["said"], between, F.lit("<"), F.get(names, s["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), F.when(s["start"] >= state["end"], said).otherwise(state["said"]).alias("said"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("said"))
    changed = F.aggregate(F.col(found), start, put, lambda s: F.concat(s["said"], F.substr(text, (s["end"] + 1).cast("int"))))
    may_have = F.coalesce(text.rlike("[0-9]|@"), F.lit(False))  # others need no shuffle
    joined = docs.where(may_have).withColumn(key, row_key(id_column, text_column)).join(spans, key, "left")
    hidden = joined.withColumn(text_column, F.when(F.col(found).isNotNull(), changed).otherwise(text)).select(columns)
    return docs.where(~may_have).union(hidden)
