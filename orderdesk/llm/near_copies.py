"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent, and only the beginning of each
document's list is indexed: long enough that two linked documents must meet
there. A rare shingle is a meeting place alone. Frequent shingles, which many
unrelated documents share, are indexed in combinations of two, from a longer
beginning that is sure to hold such a common pair. Every meeting place ties
its documents to one of them, so a place with many documents costs one row
for each, and only documents not yet in one group are compared further.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderdesk.llm.common import Workspace, map_texts, stored
from orderdesk.llm.components import connected_components
from orderdesk.llm.words import LOWER, SPACED, column_bytes, combine, find_words, mix, text_slices
from orderdesk.operators.skew import lookup_join

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in hundredths.
PERCENT = 75
#: A shingle in more documents than this is indexed in pairs.
FREQUENT = 50
#: Documents that one task compares with each other at a time.
CHUNK = 1000
#: Shingles that one task remembers as shared by several documents.
REMEMBERED_SHINGLES = 500_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, each text's in ascending order, and where each text begins.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    data, offsets = column_bytes(texts)
    words = find_words(LOWER[data], offsets, SPACED)
    hashes = words.hashes()
    shingles, at = words.windows(SHINGLE_WORDS, hashes)
    document = words.document
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS))
    whole = np.zeros(len(short), dtype=np.uint64)
    for step in range(SHINGLE_WORDS - 1):
        more = words.count[short] > step
        whole[more] = combine([whole[more], hashes[words.first[short[more]] + step]])
    shingles = np.concatenate([shingles, whole]).view(np.int64)
    document = np.concatenate([document[at], short])
    order = np.lexsort((shingles, document))
    shingles, document = shingles[order], document[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[new], np.searchsorted(document[new], np.arange(len(texts) + 1))


def _prefix(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles to index of a set of ``n``, and how many classes frequent ones fall into.

    Linked documents share all but ``n`` - 75 % of ``n`` of a set, so its
    first ``that + 1 + classes`` shingles hold ``1 + classes`` common ones.
    """
    missing = n - -(-n * PERCENT // 100)
    classes = np.maximum(1, (1 << np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)) // 8)
    return np.minimum(n, missing + 1 + classes), classes


def _summaries(rows: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set."""
    def summed(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, first = shingle_sets(batch.column("text"))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles.view(np.uint64)))])
        sums = combine([total[first[1:]] - total[first[:-1]], np.diff(first).astype(np.uint64)])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(sums.view(np.int64))],
                                          ["doc_id", "n_shingles", "set_hash"])
    return map_texts(rows.select("doc_id", "text"), summed, "doc_id long, n_shingles long, set_hash long")


def _shared_beginnings(docs: DataFrame) -> DataFrame:
    """doc_id and how many shingles of a hash-ordered beginning it shares with others, if any.

    This cheap first pass leaves out most documents before shingles are
    counted and sorted by frequency. Shingles that a task has met in two
    documents are settled there; of each, one row without an owner goes on,
    so no shingle brings more rows to a partition than there are tasks.
    """
    def begun(batches):
        common = np.zeros(0, dtype=np.int64)
        for batch in text_slices(batches):
            shingles, first = shingle_sets(batch.column("text"))
            n = np.diff(first)
            ids = batch.column("doc_id").to_numpy()
            taken = np.arange(len(shingles)) - np.repeat(first[:-1], n) < np.repeat(_prefix(n)[0], n)
            shingles, owner = shingles[taken], np.repeat(ids, n)[taken]
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            known = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(
                len(shingles), dtype=bool)
            same = shingles[1:] == shingles[:-1]
            again = np.zeros(len(shingles), dtype=bool)
            again[1:] = same
            several = again | known
            several[:-1] |= same
            counted, counts = np.unique(owner[several], return_counts=True)
            sent = ~again & ~known
            # Settled shingles go on without an owner; their documents' counts go on without a shingle.
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([shingles[sent], mix(counted.view(np.uint64)).view(np.int64)])),
                pa.array(np.concatenate([owner[sent], counted]), mask=np.concatenate([several[sent], np.zeros(len(counted), bool)])),
                pa.array(np.concatenate([np.zeros(sent.sum(), np.int64), counts]))], ["shingle", "doc_id", "settled"])
            if len(common) < REMEMBERED_SHINGLES:
                common = np.union1d(common, shingles[several & sent])

    def met(batches):
        """One row for each document of a shingle with two rows or more, which follow each other."""
        waiting, before = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks().to_batches()[0]
            shingles, settled = whole.column("shingle").to_numpy(), whole.column("settled").to_numpy()
            same = np.concatenate([[before == shingles[0]], shingles[1:] == shingles[:-1]])
            before = shingles[-2] if len(shingles) > 1 else before
            shared = (same | np.append(same[1:], False) | (settled > 0))[:-1]  # the last row waits for its neighbour
            yield _owned(whole.slice(0, len(shared)), shared)
            waiting = whole.slice(len(shared))
        if waiting is not None:
            alone = before != waiting.column("shingle")[0].as_py() and not waiting.column("settled")[0].as_py()
            yield _owned(waiting, np.array([not alone]))

    return (docs.select("doc_id", "text").mapInArrow(begun, "shingle long, doc_id long, settled long")
            .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(met, "doc_id long, shared long")
            .groupBy("doc_id").agg(F.sum("shared").alias("shared")))


def _owned(rows: pa.RecordBatch, shared: np.ndarray) -> pa.RecordBatch:
    rows = rows.filter(pa.array(shared & rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)))
    return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.maximum(rows.column("settled").to_numpy(), 1))],
                                      ["doc_id", "shared"])


def _sets(docs: DataFrame) -> DataFrame:
    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, first = shingle_sets(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(first.astype(np.int32), shingles)],
                                          ["doc_id", "shingles"])
    return map_texts(docs, listed, "doc_id long, shingles array<long>")


def _meeting_places(batches):
    """Indexed shingles and pairs of shingles of each document, from (doc_id, n, shared)."""
    for batch in batches:
        places, ids, private, sizes = [], [], [], []
        for doc_id, n, shared in zip(batch.column("doc_id").to_pylist(), batch.column("n").to_pylist(),
                                     batch.column("shared"), strict=True):
            counts = shared.values.field("count").to_numpy()
            shingles = shared.values.field("shingle").to_numpy()
            length, classes = (int(x[0]) for x in _prefix(np.array([n])))
            alone = n - len(shingles)
            first = length - classes - alone  # shingles of no other document come first and meet nobody
            found = [shingles[:max(first, 0)][counts[:max(first, 0)] <= FREQUENT].view(np.uint64)]
            if first > 0 and counts[first - 1] > FREQUENT:
                frequent = shingles[:length - alone][counts[:length - alone] > FREQUENT].view(np.uint64)
                smaller = int(_prefix(np.array([-(-n * PERCENT // 100)]))[1][0])
                found += [_pairs(frequent, c) for c in {classes, smaller}]
            own = np.concatenate(found)
            places.append(own.view(np.int64))
            ids.append(np.full(len(own), doc_id))
            private.append(np.full(len(own), alone))
            sizes.append(np.full(len(own), n, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (places, ids, private, sizes)],
                                         ["place", "doc_id", "alone", "n"])


def _pairs(shingles: np.ndarray, classes: int) -> np.ndarray:
    """Hashes of all pairs of shingles of one class; linked documents have a pair in common."""
    of = mix(shingles) % np.uint64(classes)
    pairs = [pair for c in np.unique(of) for pair in combinations(np.sort(shingles[of == c]).tolist(), 2)]
    both = np.array(pairs, dtype=np.uint64).reshape(-1, 2)
    return combine([both[:, 0], both[:, 1], np.full(len(both), classes, np.uint64)])


def _linked(common: Column, n: Column, other: Column) -> Column:
    return 100 * common >= PERCENT * (n + other - common)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between documents of different components, at most one for each document and component."""
    asked, others = rows[rows["asks"]], rows[~rows["asks"]].reset_index(drop=True)
    if asked.empty or others.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    owner = np.repeat(np.arange(len(others)), others["shingles"].map(len))
    shingles = np.concatenate(others["shingles"].tolist())
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    size, component, found = others["shingles"].map(len).to_numpy(), others["component"].to_numpy(), []
    for doc_id, own, of in zip(asked["doc_id"], asked["shingles"], asked["component"], strict=True):
        begin, end = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        n = end - begin
        hits = owner[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        common = np.bincount(hits, minlength=len(others))
        linked = np.flatnonzero((100 * common >= PERCENT * (size + len(own) - common)) & (component != of))
        _, one = np.unique(component[linked], return_index=True)
        found += [(doc_id, others["doc_id"].iat[i]) for i in linked[one]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked doc_id) of every document.

    Two documents are linked if their sets of five-word shingles, of
    lower-cased (A-Z) words between white space, have a Jaccard similarity
    of 0.75 or more; groups are what links connect. A text with one to four
    words has its whole sequence as its only shingle; one without words is
    linked to nothing. Of rows that repeat a doc_id,
    :func:`one_row_for_each_id` chooses one. A row without doc_id is linked
    to nothing and comes back with a null component_id.
    """
    docs = docs.select("doc_id", "text")
    nameless = _summaries(docs.where("doc_id is null")).select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return _groups(one_row_for_each_id(docs).where("doc_id is not null")).union(nameless)


def _groups(docs: DataFrame) -> DataFrame:
    """:func:`near_copy_groups` of documents with one row for each doc_id."""
    summary = stored(_summaries(docs), "shingle-counts")
    with Workspace(docs.sparkSession) as work:
        same = work.stored(summary.where("n_shingles > 0").groupBy("set_hash").agg(
            F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")), "equal-sets")
        links = _links(docs.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), same, work)
        groups = connected_components(links, work).withColumnRenamed("node", "first")
        # What stays to be said of equal sets with a copy or a link; the others are groups of their own.
        joined = stored(same.join(groups, "first", "left").where("copies > 1 or component is not null")
                        .select("set_hash", F.coalesce("component", "first").alias("component")), "groups")
    return lookup_join(summary, joined, "set_hash").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _links(docs: DataFrame, same: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all near copies among documents of different shingle sets."""
    n = F.col("n_shingles")
    classes = F.greatest(F.lit(1), F.expr("shiftleft(1L, int(floor(log2(n_shingles)))) div 8"))
    partnered = (_shared_beginnings(docs).join(same.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id")
                 .where(F.col("shared") >= F.least(n, 1 + classes)).select("doc_id"))
    sets = work.stored(_sets(docs.join(partnered, "doc_id", "left_semi")), "shingle-sets")

    # Order each set from rare to frequent and index its beginning.
    listed = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = listed.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    ordered = (listed.join(counts, "shingle").groupBy("doc_id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared")))
    places = work.stored(ordered.mapInArrow(_meeting_places, "place long, doc_id long, alone long, n long"), "meeting-places")
    # The document with the fewest shingles of its own is the likeliest to be linked to the others.
    hosts = (places.groupBy("place").agg(F.min(F.struct("alone", "doc_id"))["doc_id"].alias("host"), F.count("*").alias("met"))
             .where("met > 1").select("place", "host"))
    guests = work.stored(places.join(hosts, "place").where("doc_id <> host").select("host", "doc_id", "n", "alone").distinct(), "guests")

    hosted = guests.join(sets, "doc_id").join(
        sets.select(F.col("doc_id").alias("host"), F.col("shingles").alias("host_shingles")), "host")
    common = F.size(F.array_intersect("shingles", "host_shingles"))
    links = work.stored(hosted.where(_linked(common, F.size("shingles"), F.size("host_shingles")))
                        .select(F.col("doc_id").alias("a"), F.col("host").alias("b")), "links")
    return links.union(_links_beyond_hosts(guests, sets, connected_components(links, work)))


def _links_beyond_hosts(guests: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between guests of one host that the host's own links do not connect.

    Whatever meets at a place has its host in common, so comparing each
    host's guests finds every other link. Guests outside the host's
    component are compared with all guests, in chunks. A guest has at most
    its shingles that are not its own alone in common with any other, so it
    is left out if even the host's smallest guest is too large for that:
    pages of one template with texts of their own are not compared.
    """
    def component(rows: DataFrame, key: str, name: str) -> DataFrame:
        found = groups.select(F.col("node").alias(key), F.col("component").alias(name))
        return rows.join(found, key, "left").withColumn(name, F.coalesce(name, key))

    placed = component(component(guests, "doc_id", "component"), "host", "host_component")
    placed = placed.withColumn("apart", F.col("component") != F.col("host_component"))
    least = placed.groupBy("host").agg(F.min("n").alias("least"), F.count_if("apart").alias("outside")).where("outside > 0")
    able = placed.join(least.select("host", "least"), "host").where(_linked(F.col("n") - F.col("alone"), F.col("n"), F.greatest(
        F.col("least"), F.col("n") - F.col("alone"))))
    sizes = (able.groupBy("host").agg(F.count("*").alias("all"), F.count_if("apart").alias("outside"))
             .where("outside > 0 and all > 1")
             .select("host", F.ceil(F.col("all") / CHUNK).alias("chunks"), F.ceil(F.col("outside") / CHUNK).alias("asking")))
    met = able.join(sizes, "host")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Each row in its own chunk, once for every chunk of the other side."""
        mine = F.pmod(F.xxhash64(F.lit(own), "doc_id"), F.col(own))
        return rows.select("host", "doc_id", "component", F.lit(asks).alias("asks"), mine.alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    rows = dealt(met.where("apart"), True, "asking", "chunks").unionByName(dealt(met, False, "chunks", "asking"))
    return (rows.join(sets, "doc_id").groupBy("host", "asking", "chunks")
            .applyInPandas(_compare, "a long, b long"))


def one_row_for_each_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat a doc_id, the one with the smallest text, nulls last; equal texts go by the other columns."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    first = F.min(F.struct(F.col("text").isNull().alias("_missing"), F.col("text").alias("_text"), F.struct(*docs.columns).alias("_row")))
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy(F.col("doc_id").alias("_id")).agg(first.alias("_first"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(chosen.select("_first._row.*"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, with all its columns.

    Rows without doc_id are all kept; of rows that repeat one,
    :func:`one_row_for_each_id` chooses.
    """
    docs = one_row_for_each_id(docs)
    kept = _groups(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
