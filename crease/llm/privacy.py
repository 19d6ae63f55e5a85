"""Personal data in texts, and the words that give it away.

Runs on DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import stage

#: Matches of each kind, leftmost and longest, written so that no run of
#: characters is tried twice: a match starts where a run starts or where the
#: last match ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*_PATTERNS, "term"]
_PART_OF_ADDRESS = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
_WORD = r"\p{L}{2,}+"
_BLOCK = 2048


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit(_PART_OF_ADDRESS))),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Matches in rows ``doc, text``: ``doc``, ``value``, ``start``, ``end``.

    Positions are running sums over a document's matches, so the work stays in
    proportion to their number.
    """
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    found = texts.select("doc", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap")).where(F.size("value") > 0)
    each = found.select("doc", F.posexplode(F.arrays_zip("value", "gap")).alias("at", "m")).where("m.value is not null")
    so_far = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(so_far)
    return each.select("doc", F.col("m.value").alias("value"), (end - F.length("m.value")).alias("start"), end.alias("end"))


def personal_spans(texts: DataFrame) -> DataFrame:
    """Personal data of rows ``doc, text``, one row per span.

    Returns ``doc``, ``kind``, ``value``, ``start`` and ``end`` (code points,
    end exclusive).
    """
    of = lambda kind, pattern: _matches(texts, pattern).select("doc", F.lit(kind).alias("kind"), "value", "start", "end").where(_valid(kind, F.col("value")))
    return reduce(DataFrame.unionByName, (of(*x) for x in _PATTERNS.items()))


def _may_hold(text: Column) -> Column:
    """Whether a text has a match of some kind; the others have no spans.

    Most texts lack the signs that addresses and phone numbers need.
    """
    signs = {"email": text.contains("@"), "phone": text.contains("+")}
    matches = (signs.get(kind, F.lit(True)) & text.rlike(pattern) for kind, pattern in _PATTERNS.items())
    return F.coalesce(reduce(Column.__or__, matches), F.lit(False))


def disclosing_terms(texts: DataFrame, candidates: DataFrame, spans: DataFrame, threshold: float, min_documents: int) -> DataFrame:
    """Spans of words that reveal personal data of the same document.

    ``candidates`` are the rows of ``texts`` that hold the ``spans``, others
    among them do no harm.

    A word's information about a value is their pointwise mutual information
    over all documents, as a share of the value's own information: 1 if the
    word occurs only in documents with the value, 0 if they are unrelated.
    Words that reach ``threshold`` and share at least ``min_documents``
    documents with the value are returned wherever they stand in those
    documents, as spans of kind ``term``.  Words inside addresses do not count.
    """
    total = F.lit(float(max(2, texts.count())))
    held = spans.select("doc", F.xxhash64("kind", "value").alias("entity")).distinct()
    repeated = held.groupBy("entity").agg(F.count("*").alias("of_entity")).where(F.col("of_entity") >= min_documents)
    repeated = repeated.withColumn("own", F.log(total / F.col("of_entity"))).where("own > 0")
    holders = stage(held.join(repeated, "entity"), "repeated-data")
    # A word in too many documents cannot reach the threshold, whatever it shares.
    may_tell = lambda own: F.log(total / F.col("of_word")) >= threshold * F.col(own) - 1e-9

    words = F.regexp_extract_all(F.regexp_replace("text", _PATTERNS["email"], " "), F.lit(_WORD), F.lit(0))
    words = F.explode(F.array_distinct(F.transform(words, lambda w: F.xxhash64(F.lower(w))))).alias("word")
    everywhere = texts.select(words).groupBy("word").agg(F.count("*").alias("of_word")).where(F.col("of_word") >= min_documents)
    near = candidates.join(holders.groupBy("doc").agg(F.min("own").alias("least")), "doc").select("doc", "least", words)
    near = near.join(everywhere, "word").where(may_tell("least")).drop("least").join(holders, "doc").where(may_tell("own"))
    near = stage(near, "words-with-data")
    told = F.log(F.col("both") * total / (F.col("of_word") * F.col("of_entity")))
    strong = (
        near.groupBy("entity", "word").agg(F.count("*").alias("both"), *(F.first(c).alias(c) for c in ("of_word", "of_entity", "own")))
        .where((F.col("both") >= min_documents) & (told >= threshold * F.col("own"))).select("entity", "word")
    )
    terms = stage(near.join(strong, ["entity", "word"], "left_semi").select("doc", "word").distinct(), "disclosing-words")

    placed = _matches(candidates.join(terms.select("doc").distinct(), "doc", "left_semi"), _WORD)
    placed = placed.select("doc", F.xxhash64(F.lower("value")).alias("word"), "start", "end").join(terms, ["doc", "word"], "left_semi")
    addresses = spans.where("kind = 'email'").select("doc", F.lit(None).cast("long").alias("word"), "start", "end")
    so_far = Window.partitionBy("doc").orderBy("start", F.col("word").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(F.col("word").isNull(), F.col("end"))).over(so_far), F.lit(0))
    apart = placed.drop("word").withColumn("word", F.lit(0).cast("long")).unionByName(addresses.join(terms.select("doc").distinct(), "doc", "left_semi"))
    return apart.withColumn("covered", covered).where("word is not null and start >= covered").select("doc", F.lit("term").alias("kind"), "start", "end")


def find_personal_data(docs: DataFrame, threshold: float = 0.8, min_documents: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans to remove from each document that has any.

    Returns ``doc`` and ``spans``: an array of ``start, rank, kind, end`` in
    order of start and kind (``rank`` is the kind's place in :data:`KINDS`),
    positions in code points.  Null and empty texts have none.  Other columns
    are ignored; an empty table gives an empty table.  ``doc_id`` must be
    unique and not null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    candidates = stage(texts.where(_may_hold(F.col("text"))), "texts-with-data")
    base = stage(personal_spans(candidates), "personal-data")
    terms = disclosing_terms(texts, candidates, base, threshold, min_documents)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank")
    both = base.select("doc", "kind", "start", "end").unionByName(terms)
    return both.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", rank, "kind", "end"))).alias("spans"))


def _cut(text: Column, cuts: Column) -> Column:
    """The text before each cut, from its ``from`` to its ``start``, with the
    cut's label.

    A position is found by walking through the text, so long texts are first
    divided into blocks, and only a block is walked through.
    """
    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(at / _BLOCK).cast("int") for at in (start, end))
        block = lambda at: F.coalesce(F.get(blocks, at), F.lit(""))
        within = lambda at: (at % _BLOCK).cast("int")
        inner = F.array_join(F.slice(blocks, first + 2, last - first - 1), "")
        return F.when(first >= last, F.substring(block(first), within(start) + 1, F.greatest(end - start, F.lit(0)).cast("int"))).otherwise(
            F.concat(F.substring(block(first), within(start) + 1, F.lit(_BLOCK)), inner, F.substring(block(last), F.lit(1), within(end)))
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    # The outer array has one entry, so that the text is divided once.
    return F.flatten(F.transform(F.array(blocks), lambda held: F.transform(cuts, lambda c: F.concat(piece(held, c["from"], c["start"]), c["label"]))))


def remove_personal_data(docs: DataFrame, threshold: float = 0.8, min_documents: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``<EMAIL>``.

    Words that reveal personal data are generalised to ``<TERM>``.  Spans that
    overlap are replaced as one, named by the first.  Documents without spans
    and all other columns stay as they are.
    """
    spans = find_personal_data(docs, threshold, min_documents, doc_id, text).select("doc", F.explode("spans").alias("s"))
    earlier = Window.partitionBy("doc").orderBy("s.start", "s.rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.withColumn("from", F.coalesce(F.max("s.end").over(earlier), F.lit(0)))
        .withColumn("label", F.when(F.col("s.start") >= F.col("from"), F.concat(F.lit("<"), F.upper("s.kind"), F.lit(">"))).otherwise(""))
        .groupBy(F.col("doc").alias("__doc"))
        .agg(F.array_sort(F.collect_list(F.struct("s.start", "s.rank", "from", "label"))).alias("__cuts"), F.max("s.end").alias("__end"))
    )
    body = F.col(text)
    rest = F.substring(body, F.col("__end").cast("int") + 1, F.length(body))
    cleaned = F.when(F.col("__cuts").isNull(), body).otherwise(F.concat(F.array_join(_cut(body, F.col("__cuts")), ""), rest))
    held = _may_hold(body)  # the others need no join
    changed = docs.where(held).join(cuts, F.col(doc_id) == F.col("__doc"), "left").withColumn(text, cleaned)
    return docs.where(~held).unionByName(changed.drop("__doc", "__cuts", "__end"))
