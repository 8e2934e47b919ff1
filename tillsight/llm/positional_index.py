"""A positional inverted index with phrase and proximity search.

The index is a Parquet table of postings: a term's 64-bit hash, a document and a position. It is
partitioned by document and sorted by term within each file, so building it needs no shuffle and
even the most frequent term is distributed as evenly as the documents are.

A search derives candidate start positions from the postings of each phrase's rarest term, minus
that term's offset in the phrase. It intersects them with the postings of the next rarest term, and
only then reads the frequent terms, in the few remaining documents. Everything is done with built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.columns import document_key, word_array
from tillsight.operators.joins import skew_aware_join
from tillsight.runtime import materialize_and_release

_POSTINGS_SCHEMA = "term long, doc_id long, position int"
_MATCH_KEYS = ["phrase_id", "doc_id", "start"]


class PositionalIndex:
    """The index stored at ``path``. Text is tokenized by `word_array` and positions are 0-based."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of ``docs`` at ``path``, which must not exist yet.

        Documents are identified by `document_key`. Rows with the same key merge into one document
        with overlapping positions, so duplicate rows do not affect results. Give different texts
        different ids to search them separately.
        """
        words = docs.select(
            document_key().alias("doc_id"),
            posexplode(word_array("text")).alias("position", "word"),
        )
        postings = words.select(xxhash64("word").alias("term"), "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return ``n_words`` for each ``doc_id`` with at least one word."""
        max_position = F.max("position").cast("long")
        return self.postings.groupBy("doc_id").agg((max_position + 1).alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, a table of a unique ``phrase_id`` and its ``words``.

        A phrase matches in ``doc_id`` if its first word is at ``start`` and the others follow in
        order, with at most ``slop`` intervening words in total. ``distance`` is the minimum number
        of intervening words, or 0 for an exact match. An empty phrase never matches.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative, as {slop} is.")
        shifts = sequence(lit(0), when(col("offset") > 0, slop).otherwise(0))
        phrase_terms = self._slots_by_rarity(phrases).withColumn(
            "delay", explode(shifts)
        )

        rarest_terms = phrase_terms.filter("rarity = 1").select(
            "term", "phrase_id", "offset", "delay"
        )
        rarest_term_hits = skew_aware_join(
            self.postings, rarest_terms, ["term"], spread_by="doc_id"
        )
        starts = rarest_term_hits.withColumn("start", expr("position - offset - delay"))
        candidates = materialize_and_release(
            starts.filter("start >= 0").select(*_MATCH_KEYS)
        )

        second_term_hits = self._intersect(
            candidates, phrase_terms.filter("rarity = least(2, length)")
        )
        candidates = materialize_and_release(
            second_term_hits.select(*_MATCH_KEYS).distinct()
        )

        matched_terms = sort_array(collect_set(struct("offset", "delay"))).alias(
            "filled"
        )
        hits = (
            self._intersect(candidates, phrase_terms)
            .groupBy(*_MATCH_KEYS, "length")
            .agg(matched_terms)
        )
        match_ends = hits.withColumn("last", _find_ordered_match_end(col("filled")))
        return match_ends.filter(col("last.offset") == col("length") - 1).select(
            *_MATCH_KEYS, "length", col("last.delay").alias("distance")
        )

    def _postings_of(self, phrase_terms: DataFrame) -> DataFrame:
        terms = materialize_and_release(phrase_terms.select("term").distinct())
        return skew_aware_join(
            self.postings, terms, ["term"], "left_semi", spread_by="doc_id"
        )

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per word of each phrase, ranked by ascending corpus frequency."""
        words = phrases.select(
            "phrase_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "word"),
        )
        phrase_terms = words.withColumn("term", xxhash64("word")).drop("word")
        frequencies = materialize_and_release(
            self._postings_of(phrase_terms).groupBy("term").count()
        )
        with_counts = skew_aware_join(
            phrase_terms, frequencies, ["term"], "left", spread_by="phrase_id"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = with_counts.withColumn("rarity", row_number().over(rarity_window))
        return materialize_and_release(ranked.drop("count"))

    def _intersect(self, candidates: DataFrame, phrase_terms: DataFrame) -> DataFrame:
        """Join each candidate to its ``phrase_terms`` that occur at the expected positions."""
        doc_ids = materialize_and_release(candidates.select("doc_id").distinct())
        postings = skew_aware_join(
            self._postings_of(phrase_terms),
            doc_ids,
            ["doc_id"],
            "left_semi",
            "position",
        )

        expected = skew_aware_join(
            candidates, phrase_terms.drop("rarity"), ["phrase_id"], spread_by="doc_id"
        )
        probes = expected.withColumn("position", expr("start + offset + delay"))
        return probes.join(postings, ["doc_id", "position", "term"], "left_semi")


def _find_ordered_match_end(matched_terms: Column) -> Column:
    """Greedily match sorted terms, each at its earliest position after the previous one."""

    def advance(last: Column, term: Column) -> Column:
        is_next = (term["offset"] == last["offset"] + 1) & (
            term["delay"] >= last["delay"]
        )
        return when(is_next, term).otherwise(last)

    return aggregate(
        matched_terms, struct(lit(-1).alias("offset"), lit(0).alias("delay")), advance
    )
