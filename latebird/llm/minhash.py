"""Near-duplicate text detection using bottom-k MinHash sketches of word shingles.

A sketch holds the k smallest hashes of a text's shingles under a single hash function. An inverted
index on these hashes generates candidate pairs, the sketch of each pair's union estimates its
Jaccard similarity (Cohen and Kaplan, "Leveraging Discarded Samples for Tighter Estimation of
Multiple-Set Aggregates", 2009), and the full shingle sets verify the match. Four optimizations
keep the posting lists short without losing any pair that would pass the estimate:

- Texts with identical shingle sets are collapsed into one node.
- Prefix filtering: a passing pair shares enough hashes that its rarest shared hash is among the
  rarest in both sketches. Only that prefix is indexed, excluding common phrases and boilerplate.
- The sketch with the larger maximum hash has a tighter bound, so the shared hash must fall in its
  shorter leading prefix. A posting list is dropped unless its hash is in some member's leading
  prefix, which removes most of the spurious candidates that appear as the corpus grows.
- Oversized posting lists with the same first member are merged and verified against that member.
  Pairs found to be connected are then skipped, as are pairs covered by a rarer hash's list.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from latebird.llm import batches, components, sieve, tiles
from latebird.llm.components import local_connected_components
from latebird.llm.rows import document_key, pack_rows, unpack_rows
from latebird.llm.tiles import candidate_pair_mask
from latebird.llm.words import GOLDEN_RATIO_64, word_hashes
from latebird.operators.joins import Lookup
from latebird.sources.tables import write_table
from latebird.sources.workspace import new_scratch_path, store, temporary

# Long texts are weighted as one text per this many shingles, to bound memory use per tile.
_SHINGLES_PER_TEXT = 2048
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. The estimate's false-negative probability is below
    ``miss_chance``, and far lower unless the pair is right at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-5

    @cached_property
    def least_estimate(self) -> float:
        """High-probability Chernoff lower bound on a near duplicate's Jaccard estimate."""
        p = min(self.percent / 100, 0.999)
        q = np.linspace(0, p, 1000)[1:]
        kl_divergence = q * np.log(q / p) + (1 - q) * np.log((1 - q) / (1 - p))
        within_bound = np.exp(-self.sketch_size * kl_divergence) <= self.miss_chance
        return float(q[within_bound].max(initial=q[0]))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle counts as one."""
        words = word_hashes(text)
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64 + words[
                offset : offset + len(hashes)
            ]
        ordered = np.sort(hashes.view(np.int64))
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the full shingle set of each text."""
        return batches.to_list_array(
            [self.shingles(text) for text in texts.to_pylist()]
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit fingerprint (null if empty) and sketch."""
        shingle_sets = [self.shingles(text) for text in texts.to_pylist()]
        digests = [
            xxh3_128_digest(hashes) if len(hashes) else None for hashes in shingle_sets
        ]
        return batches.to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(digests, pa.binary()),
            sketch=batches.to_list_array(
                [hashes[: self.sketch_size] for hashes in shingle_sets]
            ),
        )

    def leading_counts(self, positions: pa.Array) -> pa.Array:
        """Return the length of each sketch's leading prefix.

        The prefix holds the hashes that could be the rarest one shared with a matching sketch whose
        maximum hash is smaller. Each sketch is given as the 1-based positions of its shared hashes,
        rarest first. At any position, the union contains this sketch's hashes up to that position
        plus the entire other sketch.
        """
        flat_positions, sizes = batches.flatten_lists(positions)
        overlap = np.arange(1, self.sketch_size + 1)
        max_position = (
            np.ceil(overlap / self.least_estimate) + overlap - self.sketch_size
        )
        remaining = np.full((len(sizes), self.sketch_size), np.inf, np.float32)
        remaining[overlap <= sizes[:, None]] = flat_positions
        prefix_lengths = np.zeros(len(sizes), np.int32)
        active = np.arange(len(sizes))
        while len(active):
            can_match = (np.sort(remaining) <= max_position[: remaining.shape[1]]).any(
                axis=1
            )
            active = active[can_match]
            remaining = remaining[can_match, 1:]
            prefix_lengths[active] += 1
        return pa.array(prefix_lengths)

    def likely_groups(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Cluster a posting list's members into candidate groups by estimated Jaccard similarity.

        Pairs that share a ``rarer`` hash are handled by that hash's posting list instead.
        """
        sizes = tile["n_shingles"].to_numpy()
        is_large_enough = 100 * sizes[:, None] >= self.percent * sizes
        candidates = (
            candidate_pair_mask(tile["side"].to_numpy())
            & is_large_enough
            & is_large_enough.T
        )
        if candidates.any():
            candidates &= self._pass_estimate(
                *batches.flatten_lists(tile["sketch"]), sizes
            )
        if candidates.any():
            candidates &= (
                _intersection_sizes(*batches.flatten_lists(tile["rarer"])) == 0
            )
        return _build_component_batch(tile, candidates, ["group", "tile", "node"])

    def confirmed_links(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Cluster the tile members whose exact Jaccard similarity meets the threshold."""
        hashes, sizes = batches.flatten_lists(tile["shingles"])
        overlap = _intersection_sizes(hashes, sizes)
        adjacency = 100 * overlap >= self.percent * (sizes[:, None] - overlap + sizes)
        np.fill_diagonal(adjacency, False)
        return _build_component_batch(tile, adjacency, ["node"])

    def _pass_estimate(
        self, hashes: np.ndarray, sketch_sizes: np.ndarray, set_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard estimate meets the threshold.

        Two sketches contain every hash in their sets' union up to the smaller of their cutoffs.
        """
        ends = np.cumsum(sketch_sizes)
        is_complete = sketch_sizes == set_sizes
        cutoffs = np.where(is_complete, np.inf, hashes[ends - 1])
        n_below = np.stack(
            [
                sketch.searchsorted(cutoffs, "right")
                for sketch in np.split(hashes, ends[:-1])
            ]
        )
        overlap = _intersection_sizes(hashes, sketch_sizes)
        threshold = np.where(
            is_complete[:, None] & is_complete, self.percent, 100 * self.least_estimate
        )
        return 100 * overlap >= threshold * (n_below + n_below.T - overlap)


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), slice_texts: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts with no words never match. Long texts are not truncated. Each row is
    evaluated on its own text, so duplicate rows produce duplicate results, and a null ``doc_id`` is
    the component ID only if the component has no other ID. Other columns are ignored. Each task
    compares two slices of about ``slice_texts`` texts at a time; this does not affect the result.
    """
    clustered = _cluster_duplicates(docs, config, slice_texts)
    return clustered.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def deduplicate(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), slice_texts: int = 512
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns.

    If several rows in a component share its smallest ``doc_id``, only one of them is retained.
    """
    clustered = _cluster_duplicates(docs, config, slice_texts).filter(
        F.col("n_shingles") > 0
    )
    key_counts = clustered.groupBy("key").agg(
        F.first("first_key").alias("first_key"), F.count("*").alias("n")
    )
    is_representative = (F.col("key") == F.col("first_key")).alias("stays")
    duplicate_keys = Lookup.of(
        key_counts.filter("key != first_key OR n > 1").select("key", is_representative)
    )
    packed = pack_rows(docs, key=document_key("text"))
    unique_rows = sieve.bloom_anti_join(packed, duplicate_keys, "key")
    repeated_rows = sieve.bloom_inner_join(
        packed, Lookup.of(duplicate_keys.rows.filter("stays").select("key")), "key"
    )
    return unpack_rows(unique_rows.unionByName(repeated_rows.dropDuplicates(["key"])))


def _is_representative() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def _cluster_duplicates(
    docs: DataFrame, config: MinHashConfig, slice_texts: int
) -> DataFrame:
    """Materialize each row's key and shingle count with its representative's ID and key."""
    output_path = new_scratch_path(docs.sparkSession, "near-duplicates")
    with temporary(docs.sparkSession):
        texts = docs.select(
            document_key("text").alias("key"), batches.encode_utf8("text").alias("text")
        )
        schema = "n_shingles long, fingerprint binary, sketch array<long>"
        sketch = batches.apply_arrow_udf(config.sketches, F.col("text"), schema)
        sketches = store(texts.select("key", batches.expand_struct(sketch)), "sketches")
        rank = F.struct(F.col("key.doc_id").isNull().alias("is_nameless"), "key")
        ranked = sketches.withColumn("rank", rank)
        nodes = components.build_distinct_nodes(ranked, "rank", "n_shingles", "sketch")
        edges = _SimilarityJoin(texts, nodes, config, slice_texts).links()
        component_ids = components.assign_component_ids(
            nodes.select("node", "fingerprint", "first_id"), edges
        )
        clustered = sketches.join(component_ids, "fingerprint", "left").select(
            "key",
            "key.doc_id",
            "n_shingles",
            F.col("component_id.key").alias("first_key"),
            F.coalesce("component_id.key.doc_id", "key.doc_id").alias("component_id"),
        )
        return write_table(clustered, output_path)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join that turns distinct sketches into verified near-duplicate edges."""

    texts: DataFrame
    nodes: DataFrame
    similarity: MinHashConfig
    slice_texts: int

    def links(self) -> DataFrame:
        """Return enough (``node``, ``root``) edges to connect all near duplicates."""
        prefixes = self._listed_values()
        postings = self._list_members(prefixes)
        oversized = (
            postings.filter("is_crowded")
            .groupBy("first", "node", "n_shingles", "is_crowded")
            .agg(F.min("position").alias("position"))
            .withColumn("group", F.xxhash64("first"))
        )
        verified_edges, connections = self._settle_crowds(oversized)
        regular = postings.filter("NOT is_crowded").withColumn("is_guest", F.lit(False))
        tiled = self._tiled(
            regular.unionByName(self._with_guests(oversized, connections))
        )
        rarer_hashes = F.slice("values.value", 1, F.col("position")).alias("rarer")
        tile_columns = [
            "group",
            "tile",
            "side",
            "node",
            "n_shingles",
            "sketch",
            rarer_hashes,
        ]
        candidates = tiles.apply(
            tiled.drop("n_shingles").join(prefixes, "node").select(tile_columns),
            self.similarity.likely_groups,
            "group long, tile long, node long, root long",
        )
        candidate_tiles = candidates.select(
            F.col("root").alias("group"),
            F.xxhash64("group", "tile").alias("tile"),
            "node",
        )
        return verified_edges.unionByName(self._confirm(candidate_tiles))

    def _listed_values(self) -> DataFrame:
        """Return the sketches with enough shared hashes to match, with their rarest in ``values``.

        The first ``n_leading`` hashes form the leading prefix, which spans all of ``values`` if the
        sketch contains its full shingle set.
        """
        node_hashes = self.nodes.select("node", F.explode("sketch").alias("value"))
        shared_hashes = store(
            node_hashes.groupBy("value").count().filter("count > 1"), "shared-values"
        )
        sketch = F.transform("sketch", _hash_to_float)
        shared_by_node = (
            node_hashes.join(shared_hashes, "value")
            .repartition("node")
            .groupBy("node")
            .agg(F.collect_list(F.struct("count", "value")).alias("values"))
            .join(
                self.nodes.select("node", "n_shingles", sketch.alias("sketch")), "node"
            )
        )
        min_overlap = F.least(
            F.ceil(F.col("n_shingles") * self.similarity.percent / 100),
            F.ceil(F.lit(self.similarity.sketch_size * self.similarity.least_estimate)),
        )
        prefix_length = F.size("values") - min_overlap + 1
        positions = F.transform(
            "values.value",
            lambda value: F.array_position("sketch", _hash_to_float(value)),
        )
        n_leading = F.when(
            F.col("n_shingles") <= self.similarity.sketch_size, prefix_length
        ).otherwise(
            batches.apply_arrow_udf(self.similarity.leading_counts, positions, "int")
        )
        prefixes = (
            shared_by_node.filter(prefix_length > 0)
            .withColumn("values", F.sort_array("values"))
            .withColumns(
                {"n_leading": n_leading, "values": F.slice("values", 1, prefix_length)}
            )
        )
        return store(prefixes, "rarest-values")

    def _list_members(self, prefixes: DataFrame) -> DataFrame:
        """Return the postings of lists that can yield an edge, with each list's ``first`` node.

        A posting list is pruned if its hash is in no member's leading prefix, no two members have
        similar sizes, or a rarer hash's list has the same members.
        """
        postings = prefixes.select(
            "*", F.posexplode("values").alias("position", "rarity")
        )
        band = f"int(log({101 / self.similarity.percent}, n_shingles))"
        list_stats = postings.groupBy("rarity").agg(
            F.count("*").alias("length"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.expr(f"bit_or(shiftleft(1L, {band}))").alias("bands"),
            F.bool_or(F.col("position") < F.col("n_leading")).alias("leads"),
        )
        candidate_lists = (
            list_stats.filter("leads")
            .filter(
                "bit_count(bands) < length OR (bands & (bands << 1 | bands >>> 63)) != 0"
            )
            .groupBy("length", "first", "members")
            .agg(F.min("rarity")["value"].alias("group"))
            .select(
                "group",
                "first",
                (F.col("length") > self.slice_texts).alias("is_crowded"),
            )
        )
        members = postings.selectExpr(
            "rarity.value AS group", "node", "n_shingles", "position"
        )
        return store(
            members.join(store(candidate_lists, "lists"), "group"), "list-members"
        )

    def _settle_crowds(self, oversized: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Verify each member of oversized lists once, in a slice with its lists' smallest node.

        Returns the verified edges and each member's ``ties``: the roots it is known to be connected
        to, plus its rarest oversized posting list.
        """
        assignments = oversized.groupBy("node", "n_shingles").agg(
            F.min("first").alias("group"), F.min_by("group", "position").alias("rarest")
        )
        members = store(
            assignments.withColumn("is_guest", F.expr("node != group")), "crowds"
        )
        verified_edges = store(self._confirm(self._tiled(members)), "settled")
        connections = verified_edges.union(members.select("node", "rarest"))
        return verified_edges, connections.groupBy("node").agg(
            F.collect_set("root").alias("ties")
        )

    def _with_guests(self, oversized: DataFrame, connections: DataFrame) -> DataFrame:
        """Set ``is_guest`` on members that have their list's most frequent ``ties`` entry."""
        other_connections = F.array_except("ties", F.array("group"))
        members = store(
            oversized.join(connections, "node").withColumn("ties", other_connections),
            "ties",
        )
        counts = (
            members.select("group", F.explode("ties").alias("tie"))
            .groupBy("group", "tie")
            .count()
        )
        most_frequent = counts.groupBy("group").agg(
            F.max_by("tie", "count").alias("tie")
        )
        has_most_frequent = F.coalesce(
            F.array_contains("ties", F.col("tie")), F.lit(False)
        )
        joined = Lookup.of(most_frequent).attach(members, ["group"], "left")
        return joined.withColumn("is_guest", has_most_frequent).drop("ties", "tie")

    def _tiled(self, members: DataFrame) -> DataFrame:
        weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_TEXT, F.lit(1))
        return tiles.split(members, weight, self.slice_texts)

    def _confirm(self, tiled: DataFrame) -> DataFrame:
        """Verify each tile's candidates on their full shingle sets and return matching edges."""
        tiled = store(tiled.select("group", "tile", "node"), "to-confirm")
        candidate_keys = self.nodes.select("node", "first_id.key").join(
            tiled, "node", "left_semi"
        )
        texts = sieve.bloom_inner_join(
            self.texts, Lookup.of(candidate_keys), "key"
        ).dropDuplicates(["node"])
        shingles = batches.apply_arrow_udf(
            self.similarity.shingle_sets, F.col("text"), "array<long>"
        )
        # Join while the texts are partitioned by node; Spark loses that info after a Python UDF.
        tiles_by_node = tiled.groupBy("node").agg(
            F.collect_list(F.struct("group", "tile")).alias("own")
        )
        shingle_sets = texts.join(tiles_by_node, "node").select(
            "node", "own", shingles.alias("shingles")
        )
        members = shingle_sets.select(
            F.inline("own"), "node", F.lit(tiles.BOTH).alias("side"), "shingles"
        )
        return tiles.apply(
            members, self.similarity.confirmed_links, "node long, root long"
        )


def _hash_to_float(value: Column) -> Column:
    """Cast a hash to float, offset from the minimum hash so sketch values stay distinguishable."""
    return (value + 2.0**63).cast("float")


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets, valid only off the diagonal."""
    order = np.argsort(values)
    is_repeat = np.zeros(len(values), bool)
    is_repeat[1:] = np.diff(values[order]) == 0
    is_shared = is_repeat | np.roll(is_repeat, -1)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~is_repeat[is_shared]) - 1
    n_cols = col_indices.max(initial=-1) + 1

    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = max(1, min(n_cols, _MAX_MATRIX_CELLS // len(sizes)))
    for start in range(0, n_cols, chunk_width):
        chunk = slice(*col_indices.searchsorted([start, start + chunk_width]))
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _build_component_batch(
    tile: pa.RecordBatch, adjacency: np.ndarray, columns: list[str]
) -> pa.RecordBatch | None:
    """Return the tile rows that have an edge, with their component's smallest node as ``root``."""
    if not adjacency.any():
        return None
    roots = pa.array(local_connected_components(adjacency, tile["node"].to_numpy()))
    return (
        tile.select(columns).append_column("root", roots).filter(adjacency.any(axis=1))
    )
