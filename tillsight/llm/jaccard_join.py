"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated to a single representative.
2. Representatives are shuffled by band hash. Those that share a bucket become candidates.
3. Candidates are grouped by ``leader``, the lowest id in any of their buckets, and each group is
   partitioned into cells of bounded size. A tile is a pair of cells to compare: two cells that
   share a leader or a bucket, or a cell paired with itself.
4. Each tile is verified exactly within a task, by multiplying indicator matrices of the full
   n-gram sets.

Candidate pairs are therefore only materialised inside a task. Buckets of any size are fully
verified across as many tiles as needed, and a pair that collides in several bands is verified only
once. Counting the matches among n distinct near-duplicates takes about (n / 500)^2 / 2 tiles.
Deduplicating them takes about n / 250, because documents that are already connected need not be
compared. Documents that land in an oversized bucket only because of a shared passage are pruned
before tiles are built.

Text is split on whitespace and ASCII letters are lowercased. A text shorter than the n-gram size
is a single n-gram, and a text with no words matches nothing. Rows with the same ``doc_id`` are
treated as one document, whose text is selected by hash. Rows with a null id are keyed by the hash
of their text (see `document_key`).

Null text is treated as empty and long text is not truncated. Other columns do not affect the join,
and an empty corpus returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillsight.llm import ragged
from tillsight.llm.columns import document_key, text_or_empty
from tillsight.llm.components import find_connected_components, compute_component_labels
from tillsight.llm.tasks import select_document_fields, make_text_udf
from tillsight.llm.words import GOLDEN_GAMMA, TokenizedBatch, combine, mix64
from tillsight.operators.joins import skew_aware_join, bloom_prefilter
from tillsight.runtime import materialize_and_release

CELL_NGRAMS = 2**19
# Fixed overhead added to each document's n-gram count, which also bounds the documents per cell.
_DOCUMENT_WEIGHT = 512
_MATRIX_ENTRIES = 2**22
_FINGERPRINT_COLUMNS = ["set_hash", "band_hash"]


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within ``max_hashes`` that meets ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def sketch(size: int, banding: Banding, texts: pa.Array) -> dict[str, object]:
    """Compute each text's distinct n-gram count, n-gram set hash and MinHash band hashes."""
    ngrams, offsets = TokenizedBatch.of(texts).shingle_sets(size)
    has_ngrams = np.diff(offsets) > 0
    starts = offsets[:-1][has_ngrams]
    seeds = mix64(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    multipliers = (seeds.astype(np.uint32) | 1).reshape(banding.bands, banding.rows)

    ngrams_32bit = ngrams.astype(np.uint32) | 1
    permuted = np.empty_like(ngrams_32bit)
    bands = np.zeros((len(texts), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        hashes = np.full(len(starts), seeds[band])
        for multiplier in band_multipliers:
            np.multiply(ngrams_32bit, multiplier, out=permuted)
            hashes = combine(np.minimum.reduceat(permuted, starts), hashes)
        bands[has_ngrams, band] = hashes
    return {
        "n_ngrams": np.diff(offsets),
        "set_hash": ragged.segment_sums(ngrams, offsets).view(np.int64),
        "bands": ragged.to_lists(
            bands.ravel().view(np.int64), banding.bands * np.arange(len(texts) + 1)
        ),
    }


def _build_ngram_sets(size: int, texts: pa.Array) -> dict[str, pa.Array]:
    ngrams, offsets = TokenizedBatch.of(texts).shingle_sets(size)
    return {"ngrams": ragged.to_lists(ngrams.view(np.int64), offsets)}


def _count_shared_ngrams(
    ngrams: np.ndarray, set_sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the n-gram intersection size for every pair of ``left`` and ``right`` texts."""
    order = np.argsort(ngrams)
    doc_freqs = np.diff(ragged.run_starts(ngrams[order]), append=len(ngrams))
    doc_indices = ragged.parent_indices(set_sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = ragged.parent_indices(doc_freqs)
    offsets = ragged.lengths_to_offsets(doc_freqs)

    intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    chunk_width = math.ceil(_MATRIX_ENTRIES / len(set_sizes))
    for start in range(0, len(doc_freqs), chunk_width):
        end = min(start + chunk_width, len(doc_freqs))
        entries = slice(offsets[start], offsets[end])
        indicators = np.zeros((len(set_sizes), end - start), np.float32)
        indicators[doc_indices[entries], columns[entries] - start] = 1
        intersections += indicators[left] @ indicators[right].T
    return intersections


@dataclass(frozen=True)
class _Tile:
    """A tile's documents and matching pairs. ``left`` and ``right`` are indices into ``doc_ids``."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray

    @classmethod
    def verify(cls, cells: pa.ListArray, size: int, threshold: float) -> _Tile:
        doc_ids, copies, texts = cells.flatten().flatten()
        ngrams, offsets = TokenizedBatch.of(texts).shingle_sets(size)
        set_sizes = np.diff(offsets)
        left = slice(0, len(cells[0]))
        right = slice(len(set_sizes) - len(cells[-1]), None)
        intersections = _count_shared_ngrams(ngrams, set_sizes, left, right)
        jaccard = intersections / (
            set_sizes[left, None] + set_sizes[right] - intersections
        )
        is_match = jaccard >= threshold
        rows, columns = np.nonzero(
            np.triu(is_match, 1) if len(cells) == 1 else is_match
        )
        return cls(
            doc_ids.to_numpy(),
            copies.to_numpy(),
            rows,
            columns + right.start,
            jaccard[rows, columns],
        )

    def pairs(self) -> dict[str, np.ndarray]:
        pair_ids = np.sort([self.doc_ids[self.left], self.doc_ids[self.right]], axis=0)
        return {
            "left_id": pair_ids[0],
            "right_id": pair_ids[1],
            "jaccard": self.jaccard,
        }

    def summary(self) -> dict[str, np.ndarray]:
        """Return each matched document's match count and the lowest id in its component in this tile."""
        n_docs = len(self.doc_ids)
        match_counts = np.bincount(self.left, self.copies[self.right], n_docs)
        match_counts += np.bincount(self.right, self.copies[self.left], n_docs)
        sorted_ids, ranks = np.unique(self.doc_ids, return_inverse=True)
        roots = sorted_ids[
            compute_component_labels(n_docs, ranks[self.left], ranks[self.right])[ranks]
        ]
        has_match = match_counts > 0
        return {
            "node": self.doc_ids[has_match],
            "root": roots[has_match],
            "links": match_counts[has_match].astype(np.int64),
        }


class JaccardJoin:
    """Match documents whose ``size``-word n-gram sets have a Jaccard similarity >= ``threshold``.

    Every match is verified exactly. A pair at the threshold is found with probability at least
    ``recall``, and the probability increases with similarity. The constructor eagerly sketches the
    corpus and generates candidates; the methods verify them.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        size: int = 5,
        recall: float = 0.999,
        max_hashes: int = 160,
        cell_ngrams: int = CELL_NGRAMS,
    ) -> None:
        self.banding = Banding.for_recall(threshold, recall, max_hashes)
        self._size = size
        self._threshold = threshold
        self._cell_ngrams = cell_ngrams
        self._rows = docs.select(
            document_key().alias("doc_id"),
            xxhash64(text_or_empty()).alias("digest"),
            text_or_empty().alias("text"),
            struct("*").alias("row"),
        )
        self._documents = self._sketch_documents()
        representative = F.min(struct("doc_id", "digest", "n_ngrams", "bands")).alias(
            "first"
        )
        grouped = self._documents.filter("n_ngrams > 0").groupBy(*_FINGERPRINT_COLUMNS)
        self._representatives = materialize_and_release(
            grouped.agg(count("*").alias("copies"), representative).select(
                *_FINGERPRINT_COLUMNS, "copies", "first.*"
            )
        )
        self._members, self._tiles_across = self._find_candidates()

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the lowest id with the same n-gram set."""
        duplicated = self._representatives.filter("copies > 1")
        lookup = duplicated.select(
            *_FINGERPRINT_COLUMNS, col("doc_id").alias("representative")
        )
        joined = skew_aware_join(
            self._documents, lookup, _FINGERPRINT_COLUMNS, "left", spread_by="doc_id"
        )
        return joined.select(
            "doc_id", coalesce("representative", "doc_id").alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``left_id`` < ``right_id`` pairs with their ``jaccard``.

        A group of n near-duplicates produces up to n^2 / 2 pairs; use `classes` to count matches
        without materialising them.
        """
        schema = "left_id long, right_id long, jaccard double"
        return self._verified(self._members, self._all_tiles(), _Tile.pairs, schema)

    def classes(self) -> DataFrame:
        """Return one row per document with its ``class_id`` and ``n_links``.

        ``class_id`` is the lowest id in the document's connected component. ``n_links`` is the
        number of other documents it matches, including exact duplicates.
        """
        summaries = self._summaries(self._members, self._all_tiles())
        roots = find_connected_components(summaries.filter("node != root")).withColumn(
            "links", lit(0)
        )
        by_node = summaries.unionByName(roots).groupBy("node")
        components = by_node.agg(
            F.min("root").alias("root"), F.sum("links").alias("links")
        )
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        return self._classified(components).select(
            "doc_id", "class_id", n_links.alias("n_links")
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping exactly one row for the lowest id in each class."""
        is_canonical = col("doc_id") == col("class_id")
        classified = self._classified(self._roots()).withColumn("stays", is_canonical)
        duplicates = materialize_and_release(
            classified.filter("NOT stays OR n_rows > 1").select(
                "doc_id", "digest", "stays"
            )
        )
        result = skew_aware_join(
            self._rows, duplicates.select("doc_id"), ["doc_id"], "left_anti", "digest"
        )
        result = result.select("row")
        repeated_canonical = duplicates.filter("stays")
        if repeated_canonical.count():
            versions = skew_aware_join(
                self._rows,
                repeated_canonical,
                ["doc_id", "digest"],
                "left_semi",
                "digest",
            )
            selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias(
                "row"
            )
            result = result.union(
                versions.groupBy("doc_id").agg(selected_row).select("row")
            )
        return result.select("row.*")

    def _sketch_documents(self) -> DataFrame:
        schema = "n_ngrams long, set_hash long, bands array<long>"
        sketch_udf = make_text_udf(partial(sketch, self._size, self.banding), schema)
        sketches = self._rows.select(
            "doc_id", "digest", sketch_udf("text").alias("sketch")
        )
        deduplicated = sketches.groupBy("doc_id").agg(
            count("*").alias("n_rows"),
            F.min("digest").alias("digest"),
            min_by("sketch", "digest").alias("sketch"),
        )
        band_hash = xxhash64("sketch.bands").alias("band_hash")
        return materialize_and_release(
            deduplicated.select("doc_id", "n_rows", "digest", "sketch.*", band_hash)
        )

    def _find_candidates(self) -> tuple[DataFrame, DataFrame]:
        """Return each candidate's cell, and the tiles for cells that share a bucket but not a leader."""
        doc_buckets = self._representatives.select(
            "doc_id", explode("bands").alias("bucket")
        )
        buckets = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("n")
        )
        shared_buckets = materialize_and_release(buckets.filter("n > 1").drop("n"))
        candidates = materialize_and_release(
            skew_aware_join(doc_buckets, shared_buckets, ["bucket"], spread_by="doc_id")
        )
        leaders = candidates.groupBy("doc_id").agg(F.min("leader").alias("leader"))
        doc_metadata = self._representatives.select(
            "doc_id", "digest", "copies", "n_ngrams"
        )
        members = self._in_cells(leaders.join(doc_metadata, "doc_id"))
        if members.filter("n_pieces > 1").count():
            filtered_members = members.join(
                self._loners(members, candidates), "doc_id", "left_anti"
            )
            members = self._in_cells(filtered_members.drop("piece", "n_pieces"))

        assigned = candidates.drop("leader").join(members, "doc_id")
        bucket_cells = materialize_and_release(
            assigned.select("bucket", "leader", _cell_key()).distinct()
        )
        bucket_leaders = bucket_cells.select("bucket", "leader").distinct()
        leader_pairs = bucket_leaders.join(
            bucket_leaders.toDF("bucket", "other"), "bucket"
        ).filter("leader < other")
        tiles = leader_pairs.join(
            bucket_cells.toDF("bucket", "leader", "low"), ["bucket", "leader"]
        ).join(bucket_cells.toDF("bucket", "other", "high"), ["bucket", "other"])
        return members, materialize_and_release(tiles.select("low", "high").distinct())

    def _loners(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find documents in multi-cell groups that share too few n-grams to have any match.

        A match requires at least a ``threshold`` fraction of a document's n-grams to occur in the
        other document, so one that falls short against all its candidates combined can be pruned.
        """
        large_group_docs = members.filter("n_pieces > 1").select("doc_id", "n_ngrams")
        buckets = materialize_and_release(
            candidates.join(large_group_docs, "doc_id").select("bucket").distinct()
        )
        candidate_ids = skew_aware_join(
            candidates, buckets, ["bucket"], "left_semi", "doc_id"
        ).select("doc_id")
        texts = self._texts_of(
            materialize_and_release(members.join(candidate_ids.distinct(), "doc_id"))
        )

        ngram_sets = make_text_udf(
            partial(_build_ngram_sets, self._size), "ngrams array<long>"
        )("text")
        ngrams = select_document_fields(texts, ngram_sets).select(
            "doc_id", explode_outer("ngrams").alias("ngram")
        )
        doc_freqs = ngrams.groupBy("ngram").agg(
            count("*").alias("n"), F.min("doc_id").alias("doc_id")
        )
        unshared_counts = doc_freqs.filter("n = 1").groupBy("doc_id").count()
        shared_fraction = (col("n_ngrams") - col("count")) / col("n_ngrams")
        return large_group_docs.join(unshared_counts, "doc_id").filter(
            shared_fraction < self._threshold
        )

    def _texts_of(self, members: DataFrame) -> DataFrame:
        keys = ["doc_id", "digest"]
        return skew_aware_join(
            bloom_prefilter(self._rows, members, keys),
            members,
            keys,
            spread_by="digest",
        )

    def _in_cells(self, members: DataFrame) -> DataFrame:
        """Hash-partition each leader's group into as many cells as its size needs, indexed by ``piece``."""
        members = materialize_and_release(members)
        weight = F.sum(col("n_ngrams") + _DOCUMENT_WEIGHT)
        cell_counts = members.groupBy("leader").agg(
            ceil(weight / self._cell_ngrams).alias("n_pieces")
        )
        large_groups = materialize_and_release(cell_counts.filter("n_pieces > 1"))
        joined = skew_aware_join(
            members, large_groups, ["leader"], "left", "doc_id"
        ).fillna(1, "n_pieces")
        return joined.withColumn("piece", pmod(xxhash64("doc_id"), "n_pieces"))

    def _all_tiles(self) -> DataFrame:
        return self._tiles_across.union(
            _build_tiles(self._members, sequence(lit(0), "piece"))
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the match graph, skipping pairs known to be connected.

        Within a leader's group, the first pass compares each cell only with itself and the group's
        first cell. The second pass compares only the documents outside the group's largest
        component with the rest of the group.
        """
        tiles = self._tiles_across.union(
            _build_tiles(self._members, array(lit(0), "piece"))
        )
        roots = find_connected_components(
            self._summaries(self._members, tiles).filter("node != root")
        )
        large_group_docs = self._members.filter("n_pieces > 2")
        if not large_group_docs.count():
            return roots

        with_roots = large_group_docs.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
        component_sizes = with_roots.groupBy("leader", "root").count()
        largest_components = component_sizes.groupBy("leader").agg(
            F.max(struct("count", "root"))["root"].alias("root")
        )
        outside_largest = skew_aware_join(
            with_roots,
            materialize_and_release(largest_components),
            ["leader", "root"],
            "left_anti",
            "doc_id",
        )
        unresolved = self._in_cells(
            outside_largest.withColumnRenamed("n_pieces", "n_met").drop("root")
        )
        unresolved = unresolved.withColumn("piece", -1 - col("piece"))
        tiles = _build_tiles(unresolved, sequence(lit(0), col("n_met") - 1), "n_met")
        new_summaries = self._summaries(
            large_group_docs.unionByName(unresolved.drop("n_met")), tiles
        )
        return find_connected_components(
            roots.unionByName(new_summaries.filter("node != root").drop("links"))
        )

    def _summaries(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        schema = "node long, root long, links long"
        return materialize_and_release(
            self._verified(members, tiles, _Tile.summary, schema)
        )

    def _verified(
        self,
        members: DataFrame,
        tiles: DataFrame,
        to_columns: Callable[[_Tile], dict],
        schema: str,
    ) -> DataFrame:
        verify = partial(_Tile.verify, size=self._size, threshold=self._threshold)

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cells in batch["cells"]:
                    yield pa.record_batch(to_columns(verify(cells.values)))

        texts = self._texts_of(
            members.select("doc_id", "digest", "copies", _cell_key())
        )
        docs = collect_set(struct("doc_id", "copies", "text")).alias("docs")
        cell_keys = array_distinct(array("low", "high"))
        tiles_with_docs = (
            tiles.withColumn("cell", explode(cell_keys))
            .join(texts.groupBy("cell").agg(docs), "cell")
            .groupBy("low", "high")
            .agg(collect_list("docs").alias("cells"))
            .filter(F.size("cells") == F.size(cell_keys))
        )
        return tiles_with_docs.select("cells").mapInArrow(verify_partition, schema)

    def _classified(self, components: DataFrame) -> DataFrame:
        """Join each document to its representative's row in ``components`` and assign a ``class_id``."""
        nodes = self._representatives.select(
            *_FINGERPRINT_COLUMNS, col("doc_id").alias("node"), "copies"
        )
        matched = materialize_and_release(
            nodes.join(components, "node", "left").filter(
                "copies > 1 OR root IS NOT NULL"
            )
        )
        joined = skew_aware_join(
            self._documents, matched, _FINGERPRINT_COLUMNS, "left", spread_by="doc_id"
        )
        return joined.withColumn("class_id", coalesce("root", "node", "doc_id"))


def _cell_key(piece_col: str = "piece") -> Column:
    return struct("leader", col(piece_col).alias("piece")).alias("cell")


def _build_tiles(
    members: DataFrame, target_pieces: Column, *extra_cols: str
) -> DataFrame:
    """Pair each cell in ``members`` with the same leader's cells listed in ``target_pieces``."""
    cells = members.select("leader", "piece", *extra_cols).distinct()
    cell_pairs = cells.withColumn("met", explode(array_distinct(target_pieces)))
    return cell_pairs.select(_cell_key("met"), _cell_key()).toDF("low", "high")
