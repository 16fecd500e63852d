"""Deobfuscate words using a language model that is too large to fit in a task's memory.

Distinct tokens are hashed into buckets (the ``bundle`` column). Each bucket is joined to the n-gram counts needed
to decode it, so the results are identical to decoding with the full model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint_as_table, spread
from rideshed.llm.corpus import extract_text_fields, iter_texts
from rideshed.llm.deobfuscation import (
    NGRAM_ORDER,
    Decoder,
    find_obfuscated_spans,
    split_alpha_words,
    normalized,
    deobfuscate_words,
)
from rideshed.operators.lookups import join_lookup

BYTES_PER_BUNDLE = 2**15
BUNDLES_PER_TASK = 16


class NgramTable:
    """One row per n-gram of any order, with its count and the total and distinct counts of following characters."""

    def __init__(self, ngrams: Checkpoint):
        suffixes_expr = f"explode(transform(sequence(1, {NGRAM_ORDER}), start -> substr(gram, start))) AS gram"
        counts = (
            ngrams.frame.selectExpr(suffixes_expr, "n")
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
        )
        ngram_counts = counts.selectExpr("gram", "n", "0L AS total", "0L AS followers")
        context_counts = counts.selectExpr(
            "left(gram, length(gram) - 1)", "0L", "n", "1L"
        )
        sums = (F.sum(name).alias(name) for name in ("n", "total", "followers"))
        self._counts = checkpoint_as_table(
            ngram_counts.union(context_counts).groupBy("gram").agg(*sums)
        )

    def restore(self, docs: DataFrame, name: str) -> DataFrame:
        """Add a column ``name`` containing the deobfuscated words of ``text``, joined by single spaces.

        Texts are not shuffled if only a few decodings change a word. Otherwise they are shuffled once.
        """
        digest = F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")
        tokens_col = extract_text_fields(
            "text", "tokens array<string>", _extract_candidate_tokens
        )["tokens"].alias("tokens")
        doc_tokens = checkpoint_as_table(
            docs.select(digest, tokens_col)
        ).frame.selectExpr("digest", "explode(tokens) AS token")
        obfuscated = self._consult(
            doc_tokens.select("token").distinct(),
            _get_double_letter_ngrams,
            _filter_obfuscated_tokens,
        )
        changed = checkpoint_as_table(
            self._consult(
                obfuscated.select("token"), _get_lattice_ngrams, _get_changed_decodings
            )
        )
        pairs = F.collect_set(F.struct("token", "plain")).alias("decodings")
        decodings = checkpoint_as_table(
            join_lookup(doc_tokens, changed, ["token"]).groupBy("digest").agg(pairs)
        )

        @F.arrow_udf("string")
        def deobfuscate(texts: pa.Array, doc_decodings: pa.Array) -> pa.Array:
            return pa.array(
                map(_apply_decodings, iter_texts(texts), doc_decodings), pa.string()
            )

        joined = join_lookup(
            docs.select(digest, F.struct("*").alias("row")),
            decodings,
            ["digest"],
            "left",
        )
        return joined.select(
            "row.*",
            deobfuscate(F.col("row.text").cast("string"), F.col("decodings")).alias(
                name
            ),
        )

    def _consult(
        self,
        tokens: DataFrame,
        get_ngrams: Callable[[list[str]], set[str]],
        decode_fn: Callable[[Decoder, list[str]], dict[str, str]],
    ) -> DataFrame:
        """Apply ``decode_fn`` per bucket with the counts ``get_ngrams`` selects, returning ``token`` and ``plain``."""

        def list_required_ngrams(bucket: pa.Table) -> pa.Table:
            grams = pa.array(list(get_ngrams(bucket["token"].to_pylist())), pa.string())
            return pa.table(
                {"bundle": pa.repeat(bucket["bundle"][0], len(grams)), "gram": grams}
            )

        def decode_bucket(bucket: pa.Table, counts: pa.Table) -> pa.Table:
            count_rows = zip(
                *(
                    counts[name].to_numpy().tolist()
                    for name in ("gram", "n", "total", "followers")
                )
            )
            decoded = decode_fn(Decoder({}, count_rows), bucket["token"].to_pylist())
            return pa.table(
                [
                    pa.array(list(values), pa.string())
                    for values in (decoded, decoded.values())
                ],
                ["token", "plain"],
            )

        checkpointed = checkpoint_as_table(tokens)
        n_buckets = checkpointed.size_bytes // BYTES_PER_BUNDLE + 1
        bucketed = checkpointed.frame.withColumn(
            "bundle", F.pmod(F.xxhash64("token"), F.lit(n_buckets))
        )
        buckets = spread(bucketed, ["bundle"], n_buckets, BUNDLES_PER_TASK).groupBy(
            "bundle"
        )
        required_ngrams = checkpoint_as_table(
            buckets.applyInArrow(list_required_ngrams, "bundle long, gram string")
        )
        counts = join_lookup(required_ngrams.frame, self._counts, ["gram"]).groupBy(
            "bundle"
        )
        return buckets.cogroup(counts).applyInArrow(
            decode_bucket, "token string, plain string"
        )


class _NgramRecorder(Decoder):
    """Records the n-grams looked up during decoding. No state is pruned, so lookups do not depend on the counts."""

    def __init__(self):
        super().__init__({})
        self.asked: set[str] = set()

    def probability(self, context: str, character: str) -> float:
        self.asked.add(context + character)
        return 1.0


def _extract_candidate_tokens(texts: Iterable[str]) -> Iterator[tuple]:
    """Yield each text's distinct candidate tokens, treating every double letter as possible obfuscation."""
    for text in map(normalized, texts):
        yield (
            sorted({text[start:end] for start, end in find_obfuscated_spans(text, ())}),
        )


def _get_double_letter_ngrams(tokens: list[str]) -> set[str]:
    padded_text = f" {' '.join(split_alpha_words(' '.join(tokens)))} "
    grams = (
        padded_text[start : start + NGRAM_ORDER]
        for start in range(len(padded_text) - NGRAM_ORDER + 1)
    )
    return {
        variant
        for gram in grams
        if gram[1] == gram[2]
        for variant in (gram, gram[0] + gram[2:])
    }


def _filter_obfuscated_tokens(decoder: Decoder, tokens: list[str]) -> dict[str, str]:
    return {
        token: token
        for token in tokens
        if find_obfuscated_spans(f" {token} ", decoder.usual_doubles)
    }


def _get_lattice_ngrams(tokens: list[str]) -> set[str]:
    recorder = _NgramRecorder()
    for token in tokens:
        recorder.decode(token)
    return {
        gram[start:stop]
        for gram in recorder.asked
        for start in range(NGRAM_ORDER)
        for stop in (NGRAM_ORDER - 1, NGRAM_ORDER)
    }


def _get_changed_decodings(decoder: Decoder, tokens: list[str]) -> dict[str, str]:
    decodings = zip(tokens, map(decoder.decode, tokens))
    return {
        token: decoded
        for token, decoded in decodings
        if split_alpha_words(decoded) != split_alpha_words(token)
    }


def _apply_decodings(text: str, decodings: pa.ListScalar) -> str:
    decoded_by_token = {
        pair["token"]: pair["plain"] for pair in decodings.as_py() or ()
    }
    return " ".join(
        deobfuscate_words(text, (), lambda token: decoded_by_token.get(token, token))
    )
