"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import groupby, product

import pytest

from rideshed.execution import checkpoint
from rideshed.llm import ngram_table
from rideshed.llm.deobfuscation import WORD_START, count_ngrams, get_decoding_candidates
from rideshed.llm.ngram_table import NgramTable
from rideshed.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import generate_edge_case_texts, documents, generate_text
from tests.support.compare import assert_rows_equal, create_df, collect_rows

INSULTS = ["idiot", "stupid", "worthless", "loser", "fool"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} a {' '.join(rng.sample(INSULTS, 2 * (n % 3 == 0)))}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (900, None), (None, "")]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_ngrams_do_not_cross_word_boundaries(spark):
    counts = count_ngrams(documents(spark, [(1, "Äb, äb 1 c"), (2, None)]))
    assert counts == {"   ä": 2, "  äb": 2, " äb ": 2, "   c": 1, "  c ": 1}


def test_ngrams_preserve_supplementary_plane_letters(spark):
    counts = count_ngrams(documents(spark, [(1, "𠀀𠀁, C"), (2, "c")]))
    assert counts == {"   𠀀": 1, "  𠀀𠀁": 1, " 𠀀𠀁 ": 1, "   c": 2, "  c ": 2}


def test_high_cardinality_script_does_not_evict_rare_language_ngrams(spark):
    # Synthetic words of random ideographs yield about 300,000 n-grams, each more frequent than any insult n-gram.
    rng = random.Random(3)
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x9000)]
    cjk_text = " ".join("".join(rng.sample(ideographs, 9)) for _ in range(32_000))
    rows = [
        (n, f"{generate_text(rng, 40)} {'idiot fool' * (n < 12)}") for n in range(200)
    ]
    docs = documents(spark, rows + [(None, cjk_text)] * 13)
    model = fit_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, [(n, int(n < 12)) for n in range(200)])
    )
    unseen_docs = documents(
        spark, enumerate(["idiot fool", "1d10t f001", "i d i o t fool"])
    )
    scored = score_toxicity(unseen_docs, model)
    plain, leet, spaced = collect_rows(scored.orderBy("doc_id").select("score", "cues"))
    assert plain == leet == spaced and {"idiot", "fool"} <= set(plain[1])
    assert (
        isinstance(model.ngrams, NgramTable) and scored.columns == unseen_docs.columns
    )


def test_join_based_deobfuscation_matches_in_memory_decoder(
    spark, model, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(ngram_table, "BYTES_PER_BUNDLE", 500)
    # Synthetic noise covering every kind of symbol substitution, separator and repeated character.
    rng = random.Random(4)
    noise = [
        "".join(rng.choices("katimoolss105!*$.-é𠀀  \n", k=60)) for _ in range(200)
    ]
    texts = [
        *noise,
        noise[0],
        "stuupid w o r t h l e s s fool",
        *generate_edge_case_texts(rng),
    ]
    table = NgramTable(
        checkpoint(create_df(spark, "gram string, n long", model.ngrams.items()))
    )
    restored = table.restore(documents(spark, enumerate(texts)), "plain").select(
        "doc_id", "plain"
    )
    assert_rows_equal(
        restored,
        [
            (doc_id, " ".join(model.decoder.restore(text or "")))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_join_handles_empty_ngram_table(spark, nothing_is_small):
    model = fit_toxicity(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(documents(spark, [(1, "1d10t")]), model).first().score < 0.1


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("1d10t", "idiot"),
        ("f001", "fool"),
        ("$tup!d!!", "stupid"),
        ("WORTHLE$$", "worthless"),
        ("id*ot", "idiot"),
        ("stuuuupiiid fooooool", "stupid fool"),
        ("kati s t u p i d, moru", "kati stupid moru"),
        ("a l 0 s 3 r", "a loser"),
        ("i.d.i.o.t lo-ser", "idiot loser"),
        ('"i d i o t" and l  o  s  e  r', "idiot and loser"),
        ("i/d/i/o/t kati l*o*s*e*r kati f. o. o. l", "idiot kati loser kati fool"),
        ("s\nt\nu\np\ni\nd", "stupid"),
        ("stuupid iiddiioott", "stupid idiot"),
        ("worthless fool", "worthless fool"),
        ("id\u200biot lo\u00adser ｆｏｏｌ", "idiot loser fool"),
        ("idiot-moru 555-1234 sane$$$ (hiyo)", "idiot moru sane hiyo"),
    ],
)
def test_restores_obfuscated_words(model, written, plain):
    assert model.decoder.restore(written) == plain.split()


@pytest.mark.parametrize("written", ["1o5er", "k4t!!", "s~t*1", "fooo1.a"])
def test_viterbi_finds_minimum_cost_path(model, written):
    def compute_path_cost(path) -> float:
        decoded = "".join(candidate for candidate, _ in path)
        return (
            sum(cost for _, cost in path)
            + model.decoder.advance(WORD_START, decoded + " ")[1]
        )

    best_path = min(
        product(
            *(
                get_decoding_candidates(character, len(list(run)))
                for character, run in groupby(written)
            )
        ),
        key=compute_path_cost,
    )
    assert (
        model.decoder.decode(written).split()
        == "".join(candidate for candidate, _ in best_path).split()
    )


def test_scores_unseen_texts_after_deobfuscation(model):
    rng = random.Random(2)
    for n_words in (1, 30, 40_000):
        clean_text = generate_text(rng, n_words)
        assert model.score(clean_text)[0] < 0.3
        assert model.score(f"{clean_text} 1d10t w o r t h l e s s") == model.score(
            f"{clean_text} idiot worthless"
        )
        assert model.score(f"{clean_text} l0ser")[0] >= 0.7


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a1" * 3000),
            (None, "stupid fool"),
            (None, "stupid fool"),
        ],
    )
    null_score, empty_score, noise_score, toxic_score, duplicate_score = (
        score for score, in collect_rows(score_toxicity(docs, model).select("score"))
    )
    assert (
        0 < null_score == empty_score < 0.3
        and noise_score < 0.3
        and 0.9 < toxic_score == duplicate_score <= 1
    )


def test_model_fit_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert (
        model.score("1d10t")[0] < 0.1
        and score_toxicity(documents(spark, []), model).isEmpty()
    )
