"""Ranked lexical search: the best documents for each item of a query set.

A term's weight falls with the number of documents that hold it. A document's score for
an item sums the weights of the item's terms, each damped by how seldom the document uses
the term and by the document's length. All scores are whole numbers, so they do not
depend on the order of addition.

The terms are dealt to owners by how common they are, and the items travel from owner to
owner in bundles. Each owner adds its terms' contributions to the scores that a bundle
carries, and only the last one, which has the common terms, selects the best documents.
Until then a bundle holds scores just for documents with one of the rarer terms, so little
travels. Documents are dealt into slices of bounded size, each of which a bundle visits on
its own. A term that every document holds is therefore spread over all slices.

Defined results: NULL and texts without terms are found by nothing and find nothing; each
row of `docs` is a document, also when ids repeat or are NULL (a NULL id comes first among
equal scores); equal rows of `items` count once, different texts under one id are searched
on their own; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civlink.session import stored

TOP = 10
# A term belongs to the first owner whose share of all documents it does not exceed, else to the last.
OWNER_SHARES = (0.001, 0.01)
ITEMS_PER_BUNDLE = 256
DOCS_PER_SLICE = 4096
# Texts that are counted at once, which bounds the working memory.
TEXTS_AT_ONCE = 256

# Stands for a missing id, as pandas has no whole numbers besides NULL.
NO_ID = -(1 << 63)

# Letters and digits, and every byte of a character outside ASCII.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_SCORES = "item array<long>, row array<long>, doc_id array<long>, score array<long>"
_ENTRIES = "entry_item array<long>, entry_term array<long>, entry_owner array<int>, entry_weight array<long>"


def term_counts(text: str | None) -> Counter[bytes]:
    """How often a text uses each term; only the letters A-Z are lower-cased."""
    return Counter(_TERM.findall((text or "").encode().lower()))


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per row and distinct term; the empty term stands for all terms of the row."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.iloc[start : start + TEXTS_AT_ONCE]
            counts = [term_counts(text) for text in part["text"]]
            for found in counts:
                if found:
                    found[b""] = found.total()
            out = part[["row", "id"]].loc[part.index.repeat(list(map(len, counts)))]
            out["length"] = np.repeat([found[b""] for found in counts], list(map(len, counts)))
            out["term"] = list(chain.from_iterable(counts))
            out["uses"] = list(chain.from_iterable(found.values() for found in counts))
            yield out


def split_terms(rows: DataFrame, id_column: str, text: str = "text") -> DataFrame:
    """(row, id, length, term, uses): the distinct terms of each row, and an empty one with their total."""
    known = F.coalesce(id_column, F.lit(NO_ID)).alias("id")
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), known, F.col(text).alias("text"))
    return numbered.mapInPandas(_terms, "row long, id long, length long, term binary, uses long")


def _add_scores(bundle: dict, postings: pd.DataFrame, owner: int) -> tuple[np.ndarray, ...]:
    """The bundle's scores with those of one owner's terms added: items, rows, ids, scores."""
    items = np.unique(bundle["entry_item"])
    seen = pd.DataFrame({"row": bundle["row"], "doc_id": bundle["doc_id"]})
    places = pd.concat([seen, postings[["row", "doc_id"]]]).drop_duplicates("row").sort_values("row")
    rows = places["row"].to_numpy(np.int64)
    scores = np.zeros((len(items), len(rows)), np.int64)
    scores[np.searchsorted(items, bundle["item"]), np.searchsorted(rows, bundle["row"])] = bundle["score"]

    postings = postings.sort_values("term")
    terms, impacts = postings["term"].to_numpy(np.int64), postings["impact"].to_numpy(np.int64)
    at = np.searchsorted(rows, postings["row"])
    mine = np.asarray(bundle["entry_owner"]) == owner
    entry_terms = np.asarray(bundle["entry_term"], np.int64)[mine]
    starts, ends = np.searchsorted(terms, entry_terms), np.searchsorted(terms, entry_terms, "right")
    entry_items = np.searchsorted(items, np.asarray(bundle["entry_item"])[mine])
    for item, weight, start, end in zip(entry_items, np.asarray(bundle["entry_weight"])[mine], starts, ends):
        scores[item, at[start:end]] += weight * impacts[start:end]
    item, place = np.nonzero(scores)
    return items[item], rows[place], places["doc_id"].to_numpy()[place], scores[item, place]


def _visit(owner: int):
    """One stage: the bundle of a slice meets the owner's postings of that slice."""

    def visit(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        bundle = bundles.iloc[0].to_dict()
        return pd.DataFrame([bundle | dict(zip(("item", "row", "doc_id", "score"), _add_scores(bundle, postings, owner)))])

    return visit


def _select(owner: int, top: int):
    """The last stage, which returns the slice's best documents of each item."""

    def select(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        item, _, doc_id, score = _add_scores(bundles.iloc[0].to_dict(), postings, owner)
        found = pd.DataFrame({"item": item, "doc_id": doc_id, "score": score})
        found = found.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        return found.groupby("item").head(top)

    return select


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best rows (doc_id, text) of docs for each of items (item_id, text).

    Only documents with a score above 0 are returned; equal scores rank by ascending doc_id.
    """
    asked = stored(split_terms(items.select("item_id", "text").distinct(), "item_id"), "item-terms")
    vocabulary = stored(asked.select(F.col("term").alias("word")).distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    found = split_terms(docs, "doc_id").withColumnRenamed("term", "word").join(vocabulary, "word")
    found = stored(found.select("term", "row", F.col("id").alias("doc_id"), "length", "uses", (F.col("word") == b"").alias("total")), "postings")
    n_docs, n_terms = found.where("total").agg(F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))).first()
    n_items = asked.agg(F.count_distinct("row")).first()[0]

    # The weights of the terms, and which owner has them.
    common = F.lit(2.0 * n_docs + 2) / (2 * F.col("docs") + 1)
    owner = F.lit(len(OWNER_SHARES))
    for i, share in reversed(list(enumerate(OWNER_SHARES))):
        owner = F.when(F.col("docs") <= share * n_docs, i).otherwise(owner)
    weights = found.where(~F.col("total")).groupBy("term").agg(F.count("*").alias("docs"))
    weights = weights.select("term", F.floor(1000 * F.log(common)).alias("weight"), owner.alias("owner"))

    # The bundles, each with its items' terms, and one copy for every slice of the documents.
    bundle = F.pmod(F.xxhash64("row"), F.lit(max(1, -(-n_items // ITEMS_PER_BUNDLE)))).alias("bundle")
    wanted = asked.withColumnRenamed("term", "word").join(vocabulary, "word").join(weights, "term")
    wanted = stored(wanted.select(bundle, F.col("row").alias("item"), "term", "owner", (F.col("weight") * F.col("uses")).alias("weight")), "bundles")
    slices = max(1, -(-n_docs // DOCS_PER_SLICE))
    entries = F.collect_list(F.struct("item", "term", "owner", "weight")).alias("e")
    nothing = F.array().cast("array<long>")
    bundles = wanted.groupBy("bundle").agg(entries).select(
        "bundle",
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        *[F.col(f"e.{name}").alias(f"entry_{name}") for name in ("item", "term", "owner", "weight")],
        *[nothing.alias(name) for name in ("item", "row", "doc_id", "score")],
    )

    # What a posting adds to a score for each point of weight.
    length = F.expr(f"25 + (CAST(75 AS DECIMAL(20, 0)) * length * {n_docs}) DIV {max(1, n_terms)}")
    impact = F.expr("(1000000000 * uses) DIV (1000 * uses + 8 * relative_length)")
    postings = found.where(~F.col("total")).withColumn("relative_length", length).select(
        F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"), "term", "row", "doc_id", impact.alias("impact")
    )
    postings = postings.join(wanted.select(F.col("bundle").alias("asked_by"), "term", "owner").distinct(), "term")

    key, place = ["bundle", "slice"], ["asked_by", "slice"]
    for i in range(len(OWNER_SHARES)):
        visited = bundles.groupBy(*key).cogroup(postings.where(F.col("owner") == i).groupBy(*place))
        bundles = visited.applyInPandas(_visit(i), f"bundle long, slice int, {_ENTRIES}, {_SCORES}")
    last = postings.where(F.col("owner") == len(OWNER_SHARES)).groupBy(*place)
    best = bundles.groupBy(*key).cogroup(last).applyInPandas(_select(len(OWNER_SHARES), top), "item long, doc_id long, score long")

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = asked.select(F.col("row").alias("item"), F.col("id").alias("item_id")).distinct()
    found = ranked.join(ids, "item")
    return found.select(F.nullif("item_id", F.lit(NO_ID)).alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
