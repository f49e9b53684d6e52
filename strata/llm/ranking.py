"""The documents that match queries best, by term weights.

Documents are scored in blocks.  In a block every query term has an impact list: the
documents that hold it, the greatest impact first.  The Best Position Algorithm reads
the lists of a query side by side; each document met is looked up in all of them, for
its whole score and for its places there.  A list's best position is the last one up
to which every place has been seen, by reading or by looking up.  No document unseen
so far can score more than the impacts at the best positions together, and reading
stops once that is less than the lowest score wanted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.llm.batches import slices
from strata.llm.words import numbered_words, words_of
from strata.sources.tables import ensure_checkpoint_dir

BLOCK = 65_536  # documents scored together
QUERIES = 10_000  # queries in one pass over the documents
FIRST_STEP = 32  # places read of each list before the first test


def _counted_terms(docs: DataFrame, id_col: str, text_col: str, terms: list[bytes]) -> DataFrame:
    """Per document: ``id``, ``length`` (its words) and how often (``counts``) which of
    ``terms`` (``found``, by number) stand in it."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.arrow_udf("length long, found array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        known, parts = pa.array(shared.value, pa.binary()), [(np.empty(0, np.int32),) * 4]
        for part in slices(pa.record_batch({"text": texts}), "text"):
            text, word, distinct = numbered_words(part.column("text"))
            length = np.bincount(text, minlength=part.num_rows)
            number = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy()[word]
            pairs, counts = np.unique((text * len(known) + number)[number >= 0], return_counts=True)
            parts.append((length, np.bincount(pairs // len(known), minlength=part.num_rows), pairs % len(known), counts))
        length, sizes, found, counts = map(np.concatenate, zip(*parts))
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (found, counts)]
        return pa.StructArray.from_arrays([pa.array(length, pa.int64()), *lists], ["length", "found", "counts"])

    return docs.select(F.col(id_col).alias("id"), count(text_col).alias("t")).select("id", "t.*")


class ImpactLists:
    """The impact lists of one block of documents.

    ``term``, ``doc`` and ``impact`` describe one posting each; documents are numbered
    so that of equal scores the lower number goes first.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        by_doc = np.lexsort((doc, term))
        self.doc, self.impact = doc[by_doc], impact[by_doc]
        terms, starts = np.unique(term[by_doc], return_index=True)
        self.span = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
        self.order, self.place = {}, {}

    def _read(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The postings of a list by place, and the place of each posting."""
        if term not in self.order:
            a, b = self.span[term]
            self.order[term] = np.argsort(-self.impact[a:b], kind="stable")
            self.place[term] = np.argsort(self.order[term])
        return self.order[term], self.place[term]

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` best for ``query``, a weight for each term."""
        lists = [(self.doc[a:b], self.impact[a:b] * times, *self._read(t), np.zeros(b - a + 1, bool)) for t, times in query.items() if t in self.span for a, b in [self.span[t]]]
        best, score = np.empty(0, np.int64), np.empty(0, np.int64)
        positions, step, read = [0] * len(lists), FIRST_STEP, 0
        met = np.empty(0, np.int64)
        while lists:
            ahead = np.unique(np.concatenate([docs[order[read : read + step]] for docs, _, order, _, _ in lists]))
            fresh = np.setdiff1d(ahead, met, assume_unique=True)
            met, read, step = np.union1d(met, fresh), read + step, 2 * step
            total, limit = np.zeros(len(fresh), np.int64), 0
            for i, (docs, impact, order, place, seen) in enumerate(lists):
                at = np.minimum(np.searchsorted(docs, fresh), len(docs) - 1)
                there = docs[at] == fresh
                total[there] += impact[at[there]]
                seen[place[at[there]]] = True
                positions[i] += int(np.argmin(seen[positions[i] :]))  # the last entry is never seen
                if positions[i] < len(docs):
                    limit += int(impact[order[max(0, positions[i] - 1)]])
            best, score = np.append(best, fresh), np.append(score, total)
            top = np.lexsort((best, -score))[:k]
            best, score = best[top], score[top]
            if not limit or (len(best) == k and limit < score[-1]):
                break  # no other document has any of the terms, or can reach the last one kept
        return best[score > 0], score[score > 0]


def top_documents(queries: DataFrame, docs: DataFrame, *, query_id: str, query_text: str, id_col: str, text_col: str, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``, which is above 0.  Equal scores come by ascending id.

    A term t of weight w(t) = floor(1000 ln((2N + 2) / (2 df + 1))) adds
    w * (10^9 tf div (1000 tf + 8 m)) each time the query holds it, where m is
    25 + 75 length N div L, N counts the documents that have words and L their words.
    Null texts have no words; repeated rows rank each for itself, null ids last.

    Queries are a list that is read in parts of ``QUERIES``; each part reads all
    documents once.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    listed = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).withColumn("part", F.monotonically_increasing_id()).checkpoint()
    found = None
    for first in range(0, max(1, listed.count()), QUERIES):
        part = listed.orderBy("part").offset(first).limit(QUERIES)
        some = _best_of_part(part, docs, id_col, text_col, k, block)
        found = some if found is None else found.unionByName(some)
    return found.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _best_of_part(part: DataFrame, docs: DataFrame, id_col: str, text_col: str, k: int, block: int) -> DataFrame:
    rows = part.collect()
    asked = [Counter(words_of(r.text)) for r in rows]
    terms = sorted(set().union(*asked))
    counted = _counted_terms(docs, id_col, text_col, terms).checkpoint()
    n, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.zeros(len(terms), np.int64)
    for term, df in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    number = {t: i for i, t in enumerate(terms)}
    plans = [{number[t]: times for t, times in query.items()} for query in asked]
    shared = docs.sparkSession.sparkContext.broadcast((plans, weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, weight = shared.value
        held: list[pa.RecordBatch] = []

        def ranked() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks().sort_by([("id", "ascending")])
            terms = table.column("found").combine_chunks()
            doc, term = pc.list_parent_indices(terms).to_numpy(), terms.flatten().to_numpy()
            tf, length = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64), table.column("length").to_numpy()
            m = 25 + 75 * length * n // max(total, 1)
            lists = ImpactLists(term, doc, weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc])))
            best = [lists.best(query, k) for query in plans]
            query = np.repeat(np.arange(len(plans)), [len(places) for places, _ in best])
            places, scores = map(np.concatenate, zip(*best))
            return pa.record_batch([pa.array(query, pa.int32()), table.column("id").combine_chunks().take(pa.array(places)), pa.array(scores, pa.int64())], ["number", "id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield ranked()
                held.clear()
        if held:
            yield ranked()

    kind = docs.schema[id_col].dataType.simpleString()
    best = counted.where("size(found) > 0").mapInArrow(score, f"number int, id {kind}, score long")
    order = W.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], part.select(F.lit(0).alias("number"), "query").schema)
    return top.join(F.broadcast(names), "number").select("query", "rank", "id", "score")
