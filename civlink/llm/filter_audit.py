"""How filters interact: what each removes, depending on the order in which they run.

Every document gets the set of filters it fails. Exact copies are found by an existential
self-join: a document is a copy when a row with the same hash, the same text and a smaller
doc_id exists. That row need only be the first of each text, so a text that a third of all
documents share costs one row. The ids of the copies then join the ids that fail other
filters, and the documents are counted by combination of failures. All orders of the
filters are read from these few counts.

Defined results: NULL counts as the empty text and a NULL language as the empty string;
rows with the same doc_id are one document, which fails what any of them fails and
has the first of their languages by code point; rows without doc_id are never copies and
count as one document; documents without labels are neither good nor toxic. An empty
table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civlink.session import stored

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = "[#$%&*|]"
COPY = "E"
ROWS_PER_SHARE = 500


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: whether it fails them."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\v\f\r", "     "), " "), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n_words < LEAST_WORDS,
        "B": 100 * n_distinct < LEAST_DISTINCT_PERCENT * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(MARKUP),
    }


def copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """The doc_id of every row whose text a row with a smaller doc_id has.

    `hashes` has the column hash, that of each row's text. Only texts whose hash occurs
    twice are fetched and compared, and the rows of a hash are dealt into shares of about
    ROWS_PER_SHARE, each of which meets its own copy of the first row.
    """
    repeated = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # Stored, so that Spark knows its size before it decides whether texts have to move.
    repeated = stored(repeated.select("hash", F.ceil(F.col("n") / ROWS_PER_SHARE).alias("shares")), "repeated")
    candidates = docs.withColumn("hash", F.xxhash64("text")).join(repeated, "hash")
    firsts = candidates.groupBy("hash", "text", "shares").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select("*", F.explode(F.sequence(F.lit(1), F.col("shares"))).alias("share"))
    row = candidates.withColumn("share", 1 + F.pmod(F.xxhash64("doc_id"), F.col("shares"))).alias("row")
    same = [F.col(f"row.{name}") == F.col(f"earlier.{name}") for name in ("hash", "share", "text")]
    return row.join(firsts.alias("earlier"), [*same, F.col("earlier.first") < F.col("row.doc_id")], "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents by language and by the letters of all filters they fail."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    failures = [F.when(failed, name).otherwise("") for name, failed in text_failures(F.col("text")).items()]
    judged = stored(docs.select("doc_id", "part", F.xxhash64("text").alias("hash"), F.concat(*failures).alias("failed")), "failures")

    nothing = F.lit(None)
    copied = copies(docs.select("doc_id", "text"), judged.select("hash"))
    marks = labels.select("doc_id", nothing.alias("part"), F.lit("").alias("failed"), F.col("quality") == 1, F.col("toxic") == 1)
    rows = judged.select("doc_id", "part", "failed", nothing.alias("good"), nothing.alias("toxic"))
    rows = rows.union(copied.select("doc_id", nothing, F.lit(COPY), nothing, nothing)).union(marks)
    letters = [*text_failures(F.col("failed")), COPY]
    fails = [F.coalesce(F.bool_or(F.contains("failed", F.lit(letter))), F.lit(False)) for letter in letters]
    combined = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in zip(letters, fails)])
    each = rows.groupBy("doc_id").agg(
        F.min("part").alias("part"), combined.alias("failed"), F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic")
    )
    # A label without a document has no part.
    counted = each.where("part IS NOT NULL").groupBy("part", "failed")
    return counted.agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_orders(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part.

    kept, removed, redundant (failing, but removed earlier), unique_fails (failing this
    filter only), good_lost and toxic_lost count documents; shapley sums what the filter
    removes over all orders.
    """
    orders = ["".join(order) for order in permutations(letters)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    fails = F.contains("failed", F.col("filter"))
    gone = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")

    def total(column: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    audited = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("docs", ~fails & ~gone).alias("kept"),
        total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"),
        total("docs", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return audited.select("*", shapley)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """audit_orders() of the documents (doc_id, text, lang), labelled by (doc_id, quality, toxic)."""
    return audit_orders(failure_counts(docs, labels))
