"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document: each file holds the posting lists for the documents read by one task.
Building it therefore needs no shuffle, and a frequent term's posting list is spread across all files.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.llm.corpus import deduplicate_by_doc_id
from rideshed.operators.lookups import join_lookup
from rideshed.session import make_scratch_path

# Every ASCII character other than a digit or a lowercase letter is a word separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = ""
# Positions are joined by block to avoid a quadratic blowup when a word repeats throughout a document.
BLOCK_WORDS = 32


def tokenize(text_col: str) -> Column:
    """Split a text column into words, lowercasing A-Z. Null yields an empty array."""
    lowered = F.translate(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )
    return F.array_remove(F.split(lowered, SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class PositionalIndex:
    """An index of ``docs``, backed by persisted ``postings`` (``term``, ``doc_id``, ``position``)."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Apply ``deduplicate_by_doc_id``, index every word and write the postings to a new directory."""
        spark = docs.sparkSession
        docs = deduplicate_by_doc_id(docs)
        path = path or make_scratch_path(spark, "postings")
        terms = F.concat(tokenize("text"), F.array(F.lit(END_TOKEN)))
        postings = docs.select("doc_id", F.posexplode(terms).alias("position", "term"))
        # Sorting by hash clusters each posting list as well as sorting by term does, and allows a radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls(docs, spark.read.schema(postings.schema).parquet(path))

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load the index that ``build`` wrote for the same ``docs``, so it can be reused across benchmarks."""
        return cls(deduplicate_by_doc_id(docs), docs.sparkSession.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) for each ``doc_id``."""
        return self.postings.filter(F.col("term") == END_TOKEN).selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``distance`` for every match of each ``phrase`` (single-spaced words).

        ``start`` is the phrase's start position, inferred from its rarest term. Every other term must be within
        ``slop`` of its expected position. ``distance`` is the largest such deviation, or 0 for an exact match.

        The posting lists of a phrase's two rarest terms are intersected first. The longer lists of its other terms
        are only needed near the resulting candidates, where re-tokenizing is cheaper than filtering the index.
        """
        terms_expr = "posexplode(split(phrase, ' ')) AS (offset, term)"
        terms = checkpoint(
            phrases.select("phrase").distinct().selectExpr("phrase", terms_expr)
        )
        candidates = checkpoint(self._intersect_rarest(terms, slop)).frame

        expected_positions = candidates.selectExpr("*", terms_expr).withColumn(
            "place", F.expr("start + offset")
        )
        matches = _join_postings_within_slop(
            expected_positions, self._postings_around(candidates, slop), slop
        )
        shifts = matches.groupBy(*candidates.columns, "offset").agg(
            F.expr("min(abs(position - place)) AS shift")
        )
        match_stats = shifts.groupBy(*candidates.columns).agg(
            F.count("*").alias("n_found"), F.max("shift").alias("distance")
        )
        return match_stats.filter("n_found = n_terms").select(
            "doc_id", "phrase", "start", "n_terms", "distance"
        )

    def _lists_of(self, lookup: Checkpoint, term_col: str) -> DataFrame:
        terms = lookup.reduced_to(
            lookup.frame.select(F.col(term_col).alias("term")).distinct()
        )
        return join_lookup(self.postings, terms, ["term"], "left_semi")

    def _rarest_pairs(self, terms: Checkpoint) -> Checkpoint:
        """Return each phrase's rarest ``term``, its ``second`` rarest, and the signed offset (``gap``) between them.

        A single-word phrase uses the same term for both. Phrases with a term missing from the corpus are dropped.
        """
        frequencies = checkpoint(
            self._lists_of(terms, "term")
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        with_frequency = join_lookup(terms.frame, frequencies, ["term"], "left").fillna(
            0, "frequency"
        )
        rarest_first = F.expr(
            "sort_array(collect_list(struct(frequency, term, offset))) AS rare"
        )
        ranked = with_frequency.groupBy("phrase").agg(rarest_first)
        pairs = ranked.filter("rare[0].frequency > 0").selectExpr(
            "phrase",
            "size(rare) AS n_terms",
            "rare[0].offset AS offset",
            "rare[0].term AS term",
            "rare[least(1, size(rare) - 1)].term AS second",
            "rare[least(1, size(rare) - 1)].offset - rare[0].offset AS gap",
        )
        return checkpoint(pairs)

    def _intersect_rarest(self, terms: Checkpoint, slop: int) -> DataFrame:
        """Find positions where a phrase's two rarest terms both match. Each distinct pair is evaluated once."""
        pairs = self._rarest_pairs(terms)
        pair_keys = ["term", "second", "gap"]
        anchors = join_lookup(
            self.postings,
            pairs.reduced_to(pairs.frame.select(*pair_keys).distinct()),
            ["term"],
        )
        expected_positions = anchors.selectExpr(
            "doc_id",
            "position AS anchor",
            "term AS first",
            "second AS term",
            "gap",
            "position + gap AS place",
        )
        matches = _join_postings_within_slop(
            expected_positions, self._lists_of(pairs, "second"), slop
        )
        matches = matches.selectExpr(
            "doc_id", "anchor", "first AS term", "term AS second", "gap"
        ).distinct()
        return join_lookup(matches, pairs, pair_keys).selectExpr(
            "doc_id", "phrase", "anchor - offset AS start", "n_terms"
        )

    def _postings_around(self, candidates: DataFrame, slop: int) -> DataFrame:
        bounds = candidates.groupBy("doc_id").agg(
            F.expr(f"greatest(min(start) - {slop}, 0) AS low"),
            F.expr(f"max(start + n_terms) + {slop} AS high"),
        )
        texts = join_lookup(
            self.docs.select("doc_id", "text"), checkpoint(bounds), ["doc_id"]
        )
        token_slice = F.slice(
            tokenize("text"), F.col("low") + 1, F.col("high") - F.col("low")
        )
        words = texts.select(
            "doc_id", "low", F.posexplode(token_slice).alias("index", "term")
        )
        return words.selectExpr("doc_id", "low + index AS position", "term")


def _join_postings_within_slop(
    expected_positions: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join to postings on ``doc_id`` and ``term``, keeping rows whose ``position`` is within ``slop`` of ``place``."""
    blocks_expr = f"explode(sequence((place - {slop}) div {BLOCK_WORDS}, (place + {slop}) div {BLOCK_WORDS})) AS block"
    binned = postings.selectExpr("*", f"position div {BLOCK_WORDS} AS block")
    joined = expected_positions.selectExpr("*", blocks_expr).join(
        binned.hint("merge"), ["doc_id", "block", "term"]
    )
    return joined.filter(f"abs(position - place) <= {slop}").drop("block")
