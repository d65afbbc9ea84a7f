"""Line deduplication with a log-template tree.

A line's path through the tree is its number of tokens, then its leading
tokens, then the rest of the line with variable fields generalised. Fields
with a digit (dates, amounts, ids) are always generalised. In longer lines one
stretch of the remaining tokens may vary too (a name, a title), so such a line
reaches several leaves, one per stretch left open. Leaves that several
documents reach are recurring templates: the first document keeps its lines,
later documents lose them. Generalised fields are no shared content, so rows of
numbers never recur.

Short lines such as ``}``, ``return v;`` or ``References`` recur in any large
corpus without being anybody's template. They are judged together with the
lines that follow them: only a passage that is long enough as a whole can
recur. A sentence that stands alone recurs if a good share of all documents
have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.text import GAP, kept_between_steps, let

LEADING = 3
#: A line is cut into so many stretches behind its leading tokens, of which one may vary.
STRETCHES = 3
#: Lines of fewer tokens are generalised in their digit fields only.
LEAST_OPEN = 12
#: Constant tokens, and lines at most, of a passage that can recur as such.
PASSAGE = 15
#: Plain words of a line that can recur alone, and the share of documents that must have it.
SENTENCE, SHARE = 5, 0.001
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}{2,}+[,.:!?]?(?![^\x20\x09-\x0D])"
FIELD = "<*>"
BLANKS = " \t\v\f\r"
LEAF = "array<struct<leaf:bigint,constant:int,words:int,until:int>>"


def _leaves(line: Column, at: Column) -> Column:
    """Tree leaves of the line at a place: (leaf, constant tokens, plain words,
    the last line it covers). The first leaf is the whole line's."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+", FIELD)).otherwise(line)
    tokens = F.filter(F.split(masked, GAP), lambda t: t != "")

    def grown(t: Column) -> Column:
        n = F.size(t)
        width = F.ceil((n - LEADING) / STRETCHES).cast("int")

        def leaf(key: Column, tokens: Column, words: Column) -> Column:
            constant = F.size(F.filter(tokens, lambda x: x != FIELD))
            return F.struct(key.alias("leaf"), constant.alias("constant"), words.alias("words"), at.alias("until"))

        def opened(k: Column) -> Column:
            start = k * width + LEADING
            before, after = F.slice(t, 1, start), F.slice(t, start + width + 1, n)
            return leaf(F.xxhash64(n, k, before, after), F.concat(before, after), F.lit(0))

        # Only lines too short for a passage are judged by their plain words.
        words = F.when(n.between(SENTENCE, PASSAGE - 1), F.regexp_count(line, F.lit(PLAIN_WORD))).otherwise(0)
        whole = leaf(F.xxhash64(n, F.lit(-1), t), t, words)
        some = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), opened)
        return F.when(n == 0, F.array().cast(LEAF)).when(n < LEAST_OPEN, F.array(whole)).otherwise(F.concat(F.array(whole), some))

    return let(tokens, grown)


def _with_passages(parsed: Column) -> Column:
    """Leaves of all lines, and for each short line one of the passage that it
    starts, which ends as soon as it has enough constant tokens."""

    def passage(leaves: Column, at: Column) -> Column:
        def grow(done: Column, k: Column) -> Column:
            own = F.get(F.get(parsed, k), F.lit(0))
            longer = F.struct(F.xxhash64(done["leaf"], own["leaf"]).alias("leaf"), (done["constant"] + own["constant"]).alias("constant"), F.lit(0).alias("words"), k.alias("until"))
            return F.when((done["constant"] >= PASSAGE) | own.isNull(), done).otherwise(longer)

        start = F.struct(F.lit(0).cast("long").alias("leaf"), F.lit(0).alias("constant"), F.lit(0).alias("words"), at.alias("until"))
        found = F.aggregate(F.sequence(at, F.least(at + PASSAGE - 1, F.size(parsed) - 1)), start, grow)
        some = F.filter(F.array(found), lambda p: p["constant"] >= PASSAGE)
        return F.when((F.size(leaves) == 0) | (F.get(leaves, F.lit(0))["constant"] >= PASSAGE), leaves).otherwise(F.concat(leaves, some))

    return F.transform(parsed, passage)


def _recurring_lines(docs: DataFrame, least_repeated: int) -> DataFrame:
    """(_key, _dropped): positions of the lines that a document loses."""
    written = F.filter(F.transform(_lines(docs), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")
    leaves = let(F.transform(_lines(docs), _leaves), _with_passages)
    parsed = docs.select("doc_id", F.xxhash64("text").alias("_text_key"), F.xxhash64(written).alias("_content"), leaves.alias("_parsed"))
    parsed = kept_between_steps(parsed)
    documents = parsed.count()
    reached = parsed.select("doc_id", "_text_key", "_content", F.posexplode("_parsed").alias("_line", "_leaves"))
    reached = reached.select("doc_id", "_text_key", "_content", "_line", F.inline("_leaves")).where((F.col("constant") >= PASSAGE) | (F.col("words") >= SENTENCE))
    recurring = (
        reached.groupBy("leaf", "_content")
        .agg(F.min("doc_id").alias("_first"), F.max("constant").alias("constant"))
        .groupBy("leaf")
        .agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_documents"), F.max("constant").alias("constant"))
        .where(F.col("constant") * (F.col("_documents") - 1) >= least_repeated)
        .where((F.col("constant") >= PASSAGE) | (F.col("_documents") >= SHARE * documents))
        .select("leaf", "_first")
    )
    later = reached.join(recurring, "leaf").where(~F.col("doc_id").eqNullSafe(F.col("_first")))
    lost = later.select("doc_id", "_text_key", F.explode(F.sequence("_line", "until")).alias("_line"))
    return lost.groupBy(F.struct("doc_id", "_text_key").alias("_key")).agg(F.collect_set("_line").alias("_dropped"))


def _lines(docs: DataFrame) -> Column:
    return F.split(F.coalesce(docs["text"], F.lit("")), "\n")


def drop_recurring_lines(docs: DataFrame, least_repeated: int = 40) -> DataFrame:
    """``docs`` with its texts freed of lines whose template recurs.

    A template recurs if the tokens that it repeats, its constant tokens times
    the documents beyond the first, reach ``least_repeated``. It must have 15
    constant tokens, alone or with the lines behind it, or be a sentence of five
    plain words that one in a thousand documents has. So what happens to a short
    line does not hang on the size of the corpus. The document with the smallest
    id keeps the lines. Copies of a document, equal in all lines but for blanks
    around them, count once, so a text that only occurs in copies stays whole
    for document deduplication.

    All columns stay; n_lines and n_dropped are added, and replace columns of
    those names. NULL texts stay NULL with no lines; blank lines stay where they
    are; repeated rows of one document count as one document; an empty table
    gives an empty result.
    """
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("_text_key"))
    recurring = _recurring_lines(docs, least_repeated)
    dropped = recurring["_dropped"]
    joined = docs.join(recurring, key.eqNullSafe(recurring["_key"]), "left")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    lines = _lines(docs)
    text = F.when(dropped.isNull(), docs["text"]).otherwise(let(lines, rest))
    return joined.select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.when(docs["text"].isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).alias("n_dropped"))
