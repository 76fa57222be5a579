"""Near duplicates: an exact Jaccard join on word shingles with several global token orders.

Two sets as similar as asked for must share a token among the first few of each, whatever
order all tokens are sorted by.  Candidates are therefore generated from the first tokens
under one order and must also share enough first tokens under two more, as many as their sizes
demand, before their sets are compared.  Tokens common in the corpus sort last under every order, by counts taken over
all documents, so passages found in many texts hardly ever generate candidates.

Documents with equal sets are one node.  Within a token's group, nodes are first compared
with one leader; only nodes that did not end up connected are then compared with the rest
of the group.  The position of the first common token bounds the overlap of two sets, which
rules out most pairs of copies that each have edits of their own.  Thousands of near copies
so cost a few comparisons each, not all pairs, and no link that joins two components is
missed.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import SLICE_ROWS, WordCache, free_name, map_slices, stored
from rivulet.session import read_export

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Counters of the token frequency summary; tokens share them by hash.
COUNTERS = 1 << 20
_PART = 1 << 12
ORDERS = 3

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ORDER_SEEDS = _mix(np.arange(1, ORDERS + 1, dtype=np.uint64) * _BASE)
_LETTERS = _mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(1, 257)], np.uint64) * _BASE)


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, 2 * len(self.up))
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))


_powers = _Powers()


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; of all words if fewer."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[raw], [True]))))
    if not len(edges):
        return np.empty(0, np.uint64)
    _powers.reach(len(raw) + 1)
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(_LETTERS[raw - np.uint8(1)] * _powers.up[:len(raw)], dtype=np.uint64)))
    words = _mix((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))
    run = min(size, len(words))
    out = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        out = _mix(out * _BASE + words[i:len(words) - run + 1 + i])
    return np.unique(out)


def _set_id(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _packed(counts: np.ndarray) -> bytes:
    """The counts as the smallest unsigned integers that hold them all."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // _PART}").astype(np.int64)


def _first_pass(docs: DataFrame, size: int) -> DataFrame:
    """Rows of (doc_id, text_key, n_shingles, node), and each task's token counts as (part, counts)."""
    id_type = docs.schema["doc_id"].dataType

    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema.field(0).type), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                                          ("node", pa.binary()), ("part", pa.int32()), ("counts", pa.binary())])
            sets = [shingles(text, size) for text in batch.column(1).to_pylist()]
            for tokens in sets:
                np.add.at(counts, (tokens & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            empty = [None] * len(sets)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "text_key": batch.column(2), "n_shingles": [len(s) for s in sets],
                 "node": [_set_id(s) for s in sets], "part": empty, "counts": empty}, schema=schema)
        if schema is not None:
            parts = range(COUNTERS // _PART)
            empty = [None] * len(parts)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": empty, "text_key": empty, "n_shingles": empty, "node": empty, "part": list(parts),
                 "counts": [_packed(counts[p * _PART:(p + 1) * _PART]) for p in parts]},
                schema=schema)

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        run, f"doc_id {id_type.simpleString()}, text_key long, n_shingles long, node binary, part int, counts binary")


def _commonness(parts: DataFrame) -> np.ndarray:
    """For each counter how far its total lies above the mean, on a logarithmic scale; one byte each."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + _unpacked(counts)
        yield pa.RecordBatch.from_pydict({"part": list(sums), "counts": [_packed(s) for s in sums.values()]},
                                         schema=pa.schema([("part", pa.int32()), ("counts", pa.binary())]))

    shape = "part int, counts binary"
    summed = parts.repartition("part").mapInArrow(add, shape)
    total = np.zeros(COUNTERS, np.int64)
    for row in summed.collect():  # COUNTERS numbers in all, whatever the input
        total[row["part"] * _PART:(row["part"] + 1) * _PART] += _unpacked(row["counts"])
    # Many rare tokens share a counter, so one common token shows as a small rise above the mean.
    return np.clip(np.round(16 * np.log2(np.maximum(total, 1) / max(1.0, total.mean()))), 0, 255).astype(np.uint8)


def _first_tokens(tokens: np.ndarray, common: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The tokens of a set that a similar set must share one of, under one global order."""
    size = len(tokens)
    count = size - (percent * size + 99) // 100 + 1
    rank = common[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    rank |= _mix(tokens ^ _ORDER_SEEDS[order]) >> np.uint64(8)
    if count < size:
        first = np.argpartition(rank, count - 1)[:count]
        tokens, rank = tokens[first], rank[first]
    return tokens[np.argsort(rank)]


def _signatures(docs: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """(id, node, doc_id, n, clashes, first0 .. first2): each set's first tokens under every order.

    Every distinct set has one row; ``id`` is a short name for it and ``doc_id`` one of its documents.
    The further orders keep half of each hash; ``clashes`` counts the tokens this makes equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    id_type = docs.schema["doc_id"].dataType

    def run(batches):
        seen, common, schema = set(), shared.value, None
        for batch in batches:
            schema = schema or pa.schema([
                ("node", pa.binary()), ("doc_id", batch.schema.field(0).type), ("n", pa.int64()), ("clashes", pa.int32()),
                ("first0", pa.list_(pa.int64())), *((f"first{k}", pa.list_(pa.int32())) for k in range(1, ORDERS))])
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                out: dict[str, list] = {name: [] for name in schema.names}
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = shingles(text, size)
                    node = _set_id(tokens)
                    if node is None or node in seen:
                        continue
                    seen.add(node)
                    out["node"].append(node)
                    out["doc_id"].append(doc_id)
                    out["n"].append(len(tokens))
                    out["first0"].append(_first_tokens(tokens, common, 0, percent).view(np.int64))
                    clashes = 0
                    for k in range(1, ORDERS):
                        first = _first_tokens(tokens, common, k, percent)
                        halves = np.unique(first.astype(np.uint32))
                        clashes = max(clashes, len(first) - len(halves))
                        out[f"first{k}"].append(halves.view(np.int32))
                    out["clashes"].append(clashes)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    found = docs.select("doc_id", "text").mapInArrow(
        run, f"node binary, doc_id {id_type.simpleString()}, n long, clashes int, first0 array<long>, "
        + ", ".join(f"first{k} array<int>" for k in range(1, ORDERS)))
    found = stored(found.withColumn("id", F.monotonically_increasing_id()), "signatures")
    # Several tasks may have met the same set; the row with the least id speaks for it.
    first = found.groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = stored(found.select("node", "id").join(first, "node").where("id != first").select("id"), "repeated-sets")
    return found.join(again, "id", "left_anti")


def _can_link(n_a: Column, at_a: Column, n_b: Column, at_b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar if their first common token is at these positions.

    Nothing before it is common, so the rest of either set must hold the whole overlap.
    """
    overlap = (n_a + n_b) * percent
    return ((n_a - at_a) * (100 + percent) >= overlap) & ((n_b - at_b) * (100 + percent) >= overlap)


def _least_shared(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many of their first tokens similar sets of these sizes share at least, under any order.

    Of the set whose first tokens end earlier, only the other tokens can be common unnoticed.
    """
    overlap = F.ceil((n_a + n_b) * percent / (100 + percent))
    return overlap - F.ceil(F.greatest(n_a, n_b) * percent / 100) + 1


def _verified(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) pairs that pass the other orders and whose whole sets are similar enough."""
    orders = [f"first{k}" for k in range(1, ORDERS)]
    # Written tables have known sizes, so Spark sends small ones to every task and shuffles large ones.
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    named = stored(signatures.select("id", "node", "doc_id", "n", "clashes", *orders).join(named, "id", "left_semi"), "candidates")
    for side in ("a", "b"):
        pairs = pairs.join(named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns]),
                           F.col(side) == F.col(f"id_{side}"))
    needed = _least_shared(F.col("n_a"), F.col("n_b"), percent) - F.col("clashes_a")
    for o in orders:
        pairs = pairs.where(F.size(F.array_intersect(f"{o}_a", f"{o}_b")) >= needed)
    pairs = stored(pairs.select("a", "b", "node_a", "node_b", "doc_id_a", "doc_id_b"), "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("wanted_id")).distinct(),
                    "candidate-documents")

    def begin():
        def work(batch):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            return {"node": [_set_id(shingles(text, size)) for text in texts],
                    "packed": [zlib.compress(text.encode(), 1) for text in texts]}
        return work

    # A packed text takes about a quarter of the room of its shingle set.
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi").select("text")
    texts = stored(map_slices(texts, begin, "node binary, packed binary"), "candidate-texts")

    def compare():
        sets = WordCache(lambda packed: shingles(zlib.decompress(packed).decode(), size))

        def work(batch):
            same = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = sets[a], sets[b]
                sets.trim()
                both = len(np.intersect1d(a, b, assume_unique=True))
                same.append(100 * both >= percent * (len(a) + len(b) - both))
            return {"a": batch.column(0), "b": batch.column(1), "linked": same}
        return work

    full = (pairs.select("a", "b", "node_a", "node_b")
                 .join(texts.select(F.col("node").alias("node_a"), F.col("packed").alias("text_a")), "node_a")
                 .join(texts.select(F.col("node").alias("node_b"), F.col("packed").alias("text_b")), "node_b"))
    checked = map_slices(full.select("a", "b", "text_a", "text_b"), compare, "a long, b long, linked boolean")
    return stored(checked.where("linked").select("a", "b"), "links")


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every node of the (a, b) links; the component is its least node.

    Alternates two steps that hang every node's larger, then its smaller neighbours on the
    least one, until only stars are left.  Both are joins with a map-side combined minimum.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.select("u", F.col("m").alias("v"))
                       .union(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct(), "stars")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles and first, the least (doc_id, text_key) of its component.

    Null ids come last; first is null for texts without shingles.
    """
    docs = docs.select("doc_id", "text")
    first = stored(_first_pass(docs, size), "shingle-sets")
    rows = first.where("part IS NULL").select("doc_id", "text_key", "n_shingles", "node")
    common = _commonness(first.where("part IS NOT NULL").select("part", "counts"))
    signatures = _signatures(docs, common, size, percent)

    # Most tokens occur once; counting the bare tokens first keeps their sets out of all later steps.
    entries = signatures.select(F.posexplode("first0").alias("at", "token"), "id", "n")
    shared = entries.groupBy("token").count().where("count > 1").select("token")
    groups = stored(entries.join(shared, "token", "left_semi"), "shared-tokens")
    leaders = groups.groupBy("token").agg(F.min(F.struct("at", "id", "n")).alias("leader"))

    to_leader = groups.join(leaders, "token").where((F.col("id") != F.col("leader.id")) & _can_link(
        F.col("n"), F.col("at"), F.col("leader.n"), F.col("leader.at"), percent))
    tested = stored(to_leader.select(F.least("leader.id", "id").alias("a"),
                                     F.greatest("leader.id", "id").alias("b")).distinct(), "leader-pairs")
    links = _verified(tested, signatures, docs, size, percent)

    # Nodes outside their group's largest component still have to meet the others.
    members = (groups.join(stored(connected(links), "first-components"), "id", "left")
                     .withColumn("component", F.coalesce("component", "id")))
    members = stored(members, "token-members")
    shares = members.groupBy("token", "component").count()
    largest = (shares.groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                           F.count(F.lit(1)).alias("components")).where("components > 1"))
    apart = members.join(largest.select("token", "largest"), "token")
    x, y = apart.where("component != largest").alias("x"), apart.alias("y")
    rest = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
                   & _can_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
             .join(tested, ["a", "b"], "left_anti"))
    links = links.union(_verified(stored(rest, "other-pairs"), signatures, docs, size, percent))

    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    least = rows.where("node IS NOT NULL").groupBy("node").agg(F.min(own).alias("least"))
    named = (least.join(signatures.select("node", "id"), "node").join(connected(links), "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
    names = named.groupBy("component").agg(F.min("least").alias("first"))
    of_node = stored(named.join(names, "component").select("node", "first"), "components")
    return rows.join(of_node, "node", "left").select("doc_id", "text_key", "n_shingles", "first")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; component_id is the smallest doc_id reachable by links.
    Words are separated by ASCII white space and compared with A-Z in lower case.  A text of
    fewer words is one shingle; null, empty and blank texts have none and link with
    nothing.  Repeated rows link like copies; other columns are ignored.
    """
    return _components(docs, size, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with all its columns.

    Rows are told apart by id and text, so other texts under a dropped document's id stay.
    Texts without words belong to no component and all stay.
    """
    rows = _components(docs, size, percent).where("first IS NOT NULL")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    marked = stored(rows.groupBy("doc_id", "text_key").agg(F.bool_or(is_first).alias("stays"), F.count(F.lit(1)).alias("n"))
                        .where("NOT stays OR n > 1"), "near-copies")
    key, its_id, its_key = (free_name(docs, name) for name in ("key", "its_id", "its_key"))
    keyed = docs.withColumn(key, F.xxhash64("text"))

    def matching(some: DataFrame, how: str) -> DataFrame:
        some = some.select(F.col("doc_id").alias(its_id), F.col("text_key").alias(its_key))
        return keyed.join(some, keyed["doc_id"].eqNullSafe(some[its_id]) & (keyed[key] == some[its_key]), how)

    left = matching(marked, "left_anti")
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        left = left.union(matching(repeated, "left_semi").dropDuplicates(["doc_id", key]))
    return left.select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_export(spark, tables_dir, "documents"), size=3, percent=90)
