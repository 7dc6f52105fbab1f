"""Near-duplicate vectors by hierarchical navigable small-world graphs, one graph per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.session import work_dir

LINKS, QUERIES_AT_ONCE, EXPAND_AT_ONCE = 12, 256, 4
#: Following a wider beam takes longer than comparing with a whole shard.
WIDEST = 256
#: Groups of searches for each core, so that cores with quick ones take more.
TASKS_PER_CORE = 3


class SmallWorldGraph:
    """Layers of neighbour lists over unit vectors; upper layers hold ever fewer of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.x = vectors.astype(np.float32)
        n = len(self.x)
        random = np.random.default_rng(seed)
        level = np.minimum((-np.log(1 - random.random(n)) / np.log(LINKS)).astype(int), 6)
        self.order = np.argsort(-level, kind="stable")
        self.near = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k in range(level.max() + 1 if n else 1)]
        self.entry = int(self.order[0]) if n else -1
        done = 1
        while done < n:
            batch = self.order[done : done + min(done, QUERIES_AT_ONCE)]
            self._insert(batch, level[batch])
            done += len(batch)

    def _insert(self, batch: np.ndarray, level: np.ndarray) -> None:
        start = np.full((len(batch), 1), self.entry)
        among = self.x[batch] @ self.x[batch].T
        np.fill_diagonal(among, -2)
        for k in range(len(self.near) - 1, -1, -1):
            found, alike = self._beam(self.x[batch], start, k, 32 if (level >= k).any() else 1)
            start = found[:, :4] if found.shape[1] > 4 else found
            own = np.flatnonzero(level >= k)
            if not len(own):
                continue
            # Vectors of the same batch do not see each other in the graph yet.
            peers = np.argsort(-among[np.ix_(own, own)], axis=1)[:, :LINKS]
            ids = np.concatenate([found[own], batch[own][peers]], axis=1)
            values = np.concatenate([alike[own], np.take_along_axis(among[np.ix_(own, own)], peers, axis=1)], axis=1)
            chosen = self._spread(ids, values, LINKS)
            self.near[k][batch[own], :LINKS] = chosen
            a, b = np.repeat(batch[own], LINKS), chosen.ravel()
            self._link_back(k, b[b >= 0], a[b >= 0])

    def _spread(self, ids: np.ndarray, values: np.ndarray, most: int) -> np.ndarray:
        """Take near candidates that are nearer to the vector than to one already taken, then fill up."""
        by = np.argsort(-np.where(ids >= 0, values, -3), axis=1, kind="stable")
        ids, values = np.take_along_axis(ids, by, 1), np.take_along_axis(np.where(ids >= 0, values, -3), by, 1)
        q, m = ids.shape
        own = self.x[ids]
        taken, count = np.zeros((q, m), bool), np.zeros(q, int)
        closest = np.full((q, m), -2.0, np.float32)
        for k in range(m):
            take = (values[:, k] > -2) & (closest[:, k] < values[:, k]) & (count < most * 3 // 4)
            taken[take, k] = True
            count += take
            if take.any():
                near = np.einsum("qd,qmd->qm", own[take, k], own[take])
                closest[take] = np.maximum(closest[take], near)
        rank = np.argsort(np.where(taken, 0, np.where(values > -2, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.take_along_axis(np.where(values > -2, ids, -1), rank, 1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _link_back(self, k: int, at: np.ndarray, new: np.ndarray) -> None:
        by = np.argsort(at, kind="stable")
        at, new = at[by], new[by]
        nodes, first, size = np.unique(at, return_index=True, return_counts=True)
        width = self.near[k].shape[1]
        wide = np.full((len(nodes), size.max() if len(size) else 0), -1, np.int64)
        wide[np.repeat(np.arange(len(nodes)), size), np.arange(len(at)) - np.repeat(first, size)] = new
        for lo in range(0, len(nodes), 512):
            own = nodes[lo : lo + 512]
            ids = np.concatenate([self.near[k][own], wide[lo : lo + 512]], axis=1)
            values = np.einsum("qd,qmd->qm", self.x[own], self.x[ids])
            self.near[k][own] = self._spread(ids, values, width)

    def _beam(self, q: np.ndarray, start: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, best first, by following the best open ones."""
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(self.x) + 1), bool)
        start = np.where(start < 0, len(self.x), start)
        seen[rows, start] = True
        ids = start
        values = np.where(ids < len(self.x), np.einsum("qd,qmd->qm", q, self.x[np.minimum(ids, len(self.x) - 1)]), -3)
        open_ = values > -3
        while open_.any():
            best = np.argsort(-np.where(open_, values, -4), axis=1, kind="stable")[:, :EXPAND_AT_ONCE]
            valid = np.take_along_axis(open_, best, 1)
            np.put_along_axis(open_, best, False, 1)
            new = self.near[k][np.minimum(np.take_along_axis(ids, best, 1), len(self.x) - 1)]
            new = np.where(valid[:, :, None] & (new >= 0), new, len(self.x)).reshape(len(q), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = len(self.x)
            new = np.where(seen[rows, new], len(self.x), new)
            seen[rows, new] = True
            own = np.where(new < len(self.x), np.einsum("qd,qmd->qm", q, self.x[np.minimum(new, len(self.x) - 1)]), -3)
            ids, values = np.concatenate([ids, new], 1), np.concatenate([values, own], 1)
            open_ = np.concatenate([open_, own > -3], 1)
            keep = np.argsort(-values, axis=1, kind="stable")[:, :width]
            ids, values, open_ = (np.take_along_axis(x, keep, 1) for x in (ids, values, open_))
        return np.where(values > -3, ids, -1), values

    def within(self, q: np.ndarray, least: float, width: int, slack: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, vector) places with cosine of about `least` or more, for some queries at a time.

        A beam leads to the neighbourhood; from there every vector within
        `slack` of the threshold is followed, however many there are.
        """
        n = len(self.x)
        for lo in range(0, len(q), QUERIES_AT_ONCE):
            own = q[lo : lo + QUERIES_AT_ONCE].astype(np.float32)
            start = np.full((len(own), 1), self.entry)
            for k in range(len(self.near) - 1, 0, -1):
                start = self._beam(own, start, k, 4)[0]
            ids, values = self._beam(own, start, 0, width)
            row, col = np.nonzero(values >= least - slack)
            place, value = ids[row, col], values[row, col]
            seen = np.zeros((len(own), n), bool)
            seen[row, place] = True
            rows, places = [row[value >= least - 1e-5]], [place[value >= least - 1e-5]]
            while len(row):
                new_rows, new_places = [], []
                for part in range(0, len(row), 20_000):
                    near = self.near[0][place[part : part + 20_000]]
                    r = np.repeat(row[part : part + 20_000], near.shape[1])
                    p = near.ravel()
                    ok = p >= 0
                    r, p = r[ok], p[ok]
                    fresh = ~seen[r, p]
                    key = np.unique(r[fresh].astype(np.int64) * n + p[fresh])
                    r, p = key // n, key % n
                    seen[r, p] = True
                    v = np.einsum("md,md->m", own[r], self.x[p])
                    new_rows.append(r[v >= least - slack])
                    new_places.append(p[v >= least - slack])
                    rows.append(r[v >= least - 1e-5])
                    places.append(p[v >= least - 1e-5])
                row, place = np.concatenate(new_rows), np.concatenate(new_places)
            yield np.concatenate(rows) + lo, np.concatenate(places)


def _unit(raw: np.ndarray) -> np.ndarray:
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _exact(q: np.ndarray, x: np.ndarray, row: np.ndarray, place: np.ndarray, least: float) -> np.ndarray:
    out = np.zeros(len(row), bool)
    for k in range(0, len(row), 50_000):
        s = slice(k, k + 50_000)
        out[s] = np.einsum("md,md->m", q[row[s]], x[place[s]]) >= least
    return out


def _compared(q: np.ndarray, x: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) places with cosine of about `least` or more, by comparing all."""
    for lo in range(0, len(q), QUERIES_AT_ONCE):
        row, place = np.nonzero(q[lo : lo + QUERIES_AT_ONCE] @ x.T >= least - 1e-5)
        yield row + lo, place


def _built(table: pa.Table, vectors: np.ndarray, least: float, audit: int, recall: float) -> dict:
    """The graph of a shard and the beam that passed its audit; no graph if none did."""
    x = _unit(vectors)
    graph = SmallWorldGraph(x)
    sample = np.random.default_rng(5).permutation(len(x))[:audit]
    truth = sum(int((x[sample[k : k + 64]] @ x.T >= least).sum()) for k in range(0, len(sample), 64))
    width, slack = 16, 0.02
    while graph:
        found = sum(int(_exact(x[sample], x, r, p, least).sum()) for r, p in graph.within(x[sample], least, width, slack))
        if found >= recall * truth:
            break
        width, slack = width * 2, slack * 1.5
        if width > WIDEST:
            graph = None
    own = {name: table[name].to_numpy() for name in ("key", "id", "copies")}
    return own | {"x": x, "graph": graph, "width": width, "slack": slack}


def _past_graphs(rows: DataFrame, graphs: DataFrame, shards: int) -> DataFrame:
    """Rows (with a `key`) for every shard, in groups within partitions; each group starts with the shard's graph.

    The groups are as many as keep all cores busy, or one for each shard.
    """
    copies = -(-TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism // shards)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    copy = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(copies)).cast("int")
    group = (F.col("shard") * copies + F.col("copy")).alias("group")
    queries = rows.select(every(shards).alias("shard"), copy.alias("copy"), *rows.columns).select(group, *rows.columns)
    searched = graphs.select("shard", every(copies).alias("copy"), "graph").select(group, "graph")
    both = searched.unionByName(queries, allowMissingColumns=True).repartition(shards * copies, "group")
    return both.sortWithinPartitions("group", F.isnull("graph"))


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.95,
    shard_rows: int = 20_000,
    shards: int = 4,
    audit_rows: int = 256,
    recall: float = 0.999,
) -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly), component_id and kept.

    Vectors are dealt by a hash to graphs of about `shard_rows` each, at least
    to `shards`, so a graph fits a task however many vectors there are.  All
    vectors then stream past every graph, a batch at a time.  A graph is copied
    only as often as it takes to keep all cores busy, not with the number of
    vectors, and a task holds one graph and one batch.
    A shard's beam is widened until a sample of its own vectors finds at least
    `recall` of the links that comparing with the whole shard gives; where no
    beam does, vectors are compared with the whole shard.  Equal vectors are
    searched once, as one vector with their number.  Links
    are confirmed by cosine in double precision.  A vector passes on one edge
    for each run of linked vectors with the same lowest partner, not all pairs.

    Vectors that are NULL, zero, of another length than most or that hold NULL
    or non-finite numbers link with nothing.  Repeated ids are searched once
    each and counted as other vectors; rows without an id link with nothing.
    """
    folder = work_dir(spark, "vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    numbers = F.col(vector_col).cast("array<double>")
    norm = F.aggregate(numbers, F.lit(0.0), lambda a, v: a + v * v)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("v"), norm.alias("norm"))
    fit = rows.where("id is not null and norm > 0 and norm < double('infinity') and not isnan(norm)").select("id", "v", F.size("v").alias("size"))
    common = fit.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    ids = rows.select("id")
    if common is None:
        linked = spark.createDataFrame([], "id long, n_links long")
        edges = spark.createDataFrame([], "a long, b long")
    else:
        fit = fit.where(F.col("size") == common["size"])
        equal = ["h1", "h2"]
        fit = fit.select("id", "v", F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(7), "v").alias("h2"))
        classes = fit.groupBy(*equal, "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        classes = written(classes.withColumn("key", F.monotonically_increasing_id()), "classes")
        n_classes = classes.count()
        shards = max(shards, -(-n_classes // shard_rows))
        shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")

        def build(key: tuple, table: pa.Table) -> pa.Table:
            v = np.array(table["v"].combine_chunks().flatten().to_numpy(), dtype=float).reshape(len(table), -1)
            made = _built(table, v, least, audit_rows, recall)
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "graph": pa.array([pickle.dumps(made)], pa.binary())})

        graphs = written(
            classes.select(shard.alias("shard"), "key", "id", "copies", "v").groupBy("shard").applyInArrow(build, "shard int, graph binary"), "graphs"
        )

        def links(made: dict, rows: pa.RecordBatch) -> pa.RecordBatch:
            out = {"key": [], "n": [], "id": [], "other": []}
            key, own = rows["key"].to_numpy(), rows["id"].to_numpy()
            q = _unit(np.array(rows["v"].flatten().to_numpy(), dtype=float).reshape(len(rows), -1))
            x, others, graph = made["x"], made["id"], made["graph"]
            for row, place in graph.within(q, least, made["width"], made["slack"]) if graph else _compared(q, x, least):
                ok = _exact(q, x, row, place, least) & (key[row] != made["key"][place])
                row, place = row[ok], place[ok]
                n = np.bincount(row, weights=made["copies"][place], minlength=len(q)).astype(np.int64)
                by = np.lexsort((others[place], row))
                row, place = row[by], place[by]
                # One edge to the lowest partner, and a chain from partner to partner.
                head = np.ones(len(row), bool)
                head[1:] = row[1:] != row[:-1]
                hit = row[head]
                pair = np.unique(np.stack([others[place[:-1]], others[place[1:]]], 1)[~head[1:]], axis=0) if len(row) > 1 else np.zeros((0, 2), np.int64)
                none = np.zeros(len(pair), np.int64)
                for name, heads, chain in (("key", key[hit], none), ("n", n[hit], none), ("id", own[hit], pair[:, 0]), ("other", others[place[head]], pair[:, 1])):
                    out[name] += [heads, chain]
            return pa.RecordBatch.from_pydict({k: pa.array(np.concatenate(x).astype(np.int64)) for k, x in out.items()})

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, made = None, None
            for batch in batches:
                group = batch["group"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
                for start, end in zip(cuts, cuts[1:]):
                    # The graph comes first in its group; a shard without vectors has none.
                    if end > start and batch["graph"][start].is_valid:
                        at, made = group[start], pickle.loads(batch["graph"][start].as_py())
                        start += 1
                    if end > start and group[start] == at:
                        yield links(made, batch.slice(start, end - start))

        stream = _past_graphs(classes.select("key", "id", "v"), graphs, shards)
        found = written(stream.mapInArrow(search, "key long, n long, id long, other long"), "found")
        others = found.where("n > 0").groupBy("key").agg(F.sum("n").alias("n"))
        totals = classes.join(others, "key", "left").select(*equal, F.col("id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies")).alias("n"))
        members = written(fit.select("id", *equal).join(totals, equal).select("id", "first", "n"), "members")
        edges = found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(members.select("id", "first")).where("a <> b")
        # A vector is no link of its own.
        linked = members.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    reached = connected_components(spark, edges)
    return (
        ids.join(linked, "id", "left")
        .join(reached, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.greatest(F.coalesce("n_links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
