"""Removal of personal data and of the words that give it away.

Identifiers are found by their form. Taking them out is not enough if a word
beside them names the same person, so the corpus itself is asked how much every
nearby word reveals. With p(e) the share of documents that hold identifier e,
knowing that a document contains word t leaves ``-log2 p(e|t)`` bits of doubt
about e: its information content less its pointwise mutual information with t.
Words that leave too little doubt are generalised, and those that leave almost
none are removed. Shares seen in few texts are smoothed, so removal takes more
evidence than generalising.

Any rare word of a text stands beside its identifier, though at most a few can
be the name of its owner. So words that fit an identifier equally well share
the evidence: ``log2`` of their number is further doubt. Names stand out from
other rare words by a capital inside a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertrail.llm.text import kept_between_steps, let

# The patterns of the four kinds, written so that no text makes them backtrack: possessive repeats, and starts inside a run that failed are skipped.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "term")
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
TERM = r"[\p{L}\p{N}]+"
#: A capitalised word that does not begin a sentence.
NAME = r"(?<=[^.!?:\s|]\x20)\p{Lu}[\p{L}\p{N}]*"
#: Words that a name is made of.
NAME_WORDS = 3
#: Matches whose places are added up together.
GROUP = 64
#: Terms that are sent to all tasks at most; more are joined by a shuffle.
SENT = 100_000


def _located(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern, leftmost and not overlapping, with their places."""
    pattern = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))

    def add(done: Column, found: Column) -> Column:
        start = done["at"] + found["gap"]
        end = start + F.length(found["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), found["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
        return let(let(pairs, in_groups), placed_groups)

    def in_groups(pairs: Column) -> Column:
        last = (F.size(pairs) - 1).cast("int")
        return F.transform(F.sequence(F.lit(0), last, F.lit(GROUP)), lambda k: F.transform(F.sequence(k, F.least(k + GROUP - 1, last)), lambda i: F.get(pairs, i)))

    def placed_groups(groups: Column) -> Column:
        # Adding to an array copies it, so groups are measured first and then filled one by one.
        lengths = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda done, found: done + found["gap"] + F.length(found["value"])))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda done, length: F.concat(done, F.array(F.element_at(done, -1) + length)))

        def fill(starts: Column) -> Column:
            def spans(group: Column, k: Column) -> Column:
                return F.aggregate(group, F.struct(F.get(starts, k).alias("at"), F.array().cast(SPAN).alias("spans")), add, lambda done: done["spans"])

            return F.flatten(F.transform(groups, spans))

        return let(starts, fill)

    none = F.array().cast(SPAN)
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(F.size(values) == 0, none).otherwise(placed(values)))


def identifiers(text: Column) -> Column:
    """Emails, IP addresses, payment cards and phone numbers of a text, by
    place: structs (start, kind, end, value), end exclusive. IP parts are at
    most 255, cards have 12 to 19 digits and pass the Luhn check, phones have 9
    to 15 digits; other matches are dropped."""
    none = F.array().cast(SPAN)

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    emails = F.when(F.contains(text, F.lit("@")), _located(text, EMAIL, 0)).otherwise(none)
    ips = F.filter(_located(text, IP, 1), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    cards = F.filter(_located(text, CARD, 2), lambda s: F.length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s)))
    phones = F.when(F.contains(text, F.lit("+")), F.filter(_located(text, PHONE, 3), lambda s: F.length(digits(s)).between(9, 15))).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(ips, cards, phones)).otherwise(none)
    return F.array_sort(F.concat(emails, numbers))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(docs: DataFrame, located: DataFrame, generalise_bits: float, remove_bits: float, smoothing: float) -> DataFrame:
    """(term, removed, elsewhere): words that leave at most ``generalise_bits``
    of doubt about some identifier in the same document; removed is true up to
    ``remove_bits``, elsewhere if documents without identifiers have the word.

    What n different texts show counts n / (n + ``smoothing``), so copies of one
    text prove no more than the text itself. Words that the same number of texts
    tie to a document's identifiers are rivals, see above."""
    terms = located.select("_row", F.explode("_terms").alias("term"), F.col("_names"))
    terms = terms.select("_row", "term", F.array_contains("_names", F.col("term")).alias("name"))
    marked = terms.groupBy("term").agg(F.count(F.lit(1)).alias("marked"))
    found = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    # No identifier is in more of a word's documents than all identifiers together.
    close = kept_between_steps(found.join(marked, "term").where(F.log2(F.col("documents") / F.col("marked")) <= generalise_bits))

    # Every word here stands beside an identifier once; only what both repeat can show more.
    entities = located.select("_row", "_text_key", F.explode("_entities").alias("entity"))
    repeated = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("entity")
    pairs = entities.join(repeated, "entity").join(terms.join(close.where("documents > 1").select("term"), "term"), "_row")
    texts = F.count(F.lit(1))
    together = (
        pairs.groupBy("entity", "term", "_text_key").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("entity", "term").agg(F.struct((F.sum("n") * texts / (texts + smoothing)).alias("together"), texts.alias("texts")).alias("seen"))
        .groupBy("term").agg(F.max("seen").alias("seen"))
    )
    doubt = F.log2(F.col("documents") / F.greatest("seen.together", F.lit(1 / (1 + smoothing))))
    known = close.join(together, "term", "left").select(
        "term", doubt.alias("doubt"), F.coalesce("seen.texts", F.lit(1)).alias("texts"), (F.col("documents") > F.col("marked")).alias("elsewhere")).where(F.col("doubt") <= generalise_bits)

    rivals = Window.partitionBy("_row", "texts")
    # A word without a capital that was seen in one text must stand alone.
    all_rivals = F.count(F.lit(1)).over(rivals) / F.when(F.col("texts") > 1, NAME_WORDS).otherwise(1)
    among = F.when(F.col("name"), F.count_if("name").over(rivals) / NAME_WORDS).otherwise(all_rivals)
    shared = terms.join(known, "term").select("term", "elsewhere", (F.col("doubt") + F.log2(F.greatest(among, F.lit(1.0)))).alias("doubt"))
    least = shared.groupBy("term").agg(F.min("doubt").alias("doubt"), F.first("elsewhere").alias("elsewhere"))
    return least.where(F.col("doubt") <= generalise_bits).select("term", (F.col("doubt") <= remove_bits).alias("removed"), "elsewhere")


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, text key, columns of terms) for every document and term in it."""
    count = terms.count()
    words = docs.select("doc_id", F.xxhash64("text").alias("_text_key"), F.explode(_terms(F.col("text"))).alias("term"))
    if count == 0:
        words = words.limit(0)
    return words.join(F.broadcast(terms) if count <= SENT else terms, "term")


def find_personal_data(docs: DataFrame, generalise_bits: float = 1.0, remove_bits: float = 0.15, smoothing: float = 0.5) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, text, identifiers (found by form) and spans (these and the
    revealing terms), both as structs (start, kind, end, value) ordered by
    place, and removed, the terms to remove rather than generalise. NULL texts
    count as empty; repeated rows are answered each; an empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    clean = docs.select("doc_id", text.alias("text"))
    marked = clean.select("doc_id", F.xxhash64("text").alias("_text_key"), "text", identifiers(F.col("text")).alias("identifiers")).where(F.size("identifiers") > 0)
    entities = F.array_distinct(F.transform("identifiers", lambda s: F.xxhash64(s["kind"], s["value"])))
    beyond = F.regexp_replace("text", "|".join(f"(?:{p})" for p in (EMAIL, IP, CARD, PHONE)), "\n")
    names = F.transform(F.regexp_extract_all(beyond, F.lit(NAME), F.lit(0)), F.lower)
    located = kept_between_steps(marked.select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "_text_key", "identifiers", entities.alias("_entities"), _terms(beyond).alias("_terms"), F.array_distinct(names).alias("_names")))
    revealing = kept_between_steps(revealing_terms(clean, located, generalise_bits, remove_bits, smoothing))
    beside = located.select("doc_id", "_text_key", F.explode("_terms").alias("term")).join(revealing, "term")
    hits = beside.unionByName(_documents_with(clean, revealing.where("elsewhere"))).groupBy("doc_id", "_text_key").agg(F.collect_set("term").alias("_terms"), F.collect_set(F.when(F.col("removed"), F.col("term"))).alias("removed"))
    plain = located.select("doc_id", "_text_key", "identifiers").distinct()
    plan = plain.join(hits, ["doc_id", "_text_key"], "full").select(F.struct("doc_id", "_text_key").alias("_key"), "identifiers", "_terms", "removed")
    joined = clean.join(plan, F.struct(clean["doc_id"], F.xxhash64(clean["text"]).alias("_text_key")).eqNullSafe(F.col("_key")), "left")
    own = F.coalesce("identifiers", F.array().cast(SPAN))
    hits = F.filter(_located(F.col("text"), TERM, 4), lambda t: F.array_contains("_terms", F.lower(t["value"])))
    outside = F.filter(hits, lambda t: ~F.exists(own, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("_terms").isNull(), own).otherwise(F.array_sort(F.concat(own, outside)))
    return joined.select("doc_id", "text", own.alias("identifiers"), spans.alias("spans"), F.coalesce("removed", F.array().cast("array<string>")).alias("removed"))


def sanitise(found: DataFrame) -> DataFrame:
    """(doc_id, text) with the spans of ``find_personal_data`` taken out: each
    becomes its kind in brackets, terms to remove vanish. Where spans overlap,
    the later one only covers what is left of it."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        name = F.get(F.array(*map(F.lit, KINDS)), span["kind"])
        label = F.when((span["kind"] == 4) & F.array_contains("removed", F.lower(span["value"])), "").otherwise(F.concat(F.lit("["), name, F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(gap, label)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate("spans", start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(rest).alias("text"))


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: identifiers by kind, a digest of their spans, and all
    spans as text, ``kind:start:end`` joined by commas."""
    found = find_personal_data(docs)

    def count_of(kind: int) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count_of(kind) for kind in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("identifiers")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
