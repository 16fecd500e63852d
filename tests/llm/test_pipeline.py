"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, write_tables


def write_corpus(output_dir, rows: list[tuple], question: str) -> str:
    documents = {
        name: [row[i] for row in rows]
        for i, name in enumerate(["doc_id", "text", "lang", "source"])
    }
    documents |= {name: ["extra"] * len(rows) for name in CONFLICTING_COLUMNS}
    return write_tables(
        output_dir, documents=documents, benchmark={"item_id": [1], "text": [question]}
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    question = generate_text(rng, 12)
    # Source "a" is small and has the largest weight, so each of its documents that passes filtering is sampled three times.
    clean_rows = [
        (
            doc_id,
            generate_text(rng, 400),
            "aa",
            "a" if doc_id < 5 else rng.choice(["b", None]),
        )
        for doc_id in range(60)
    ]
    texts_to_drop = {
        100: None,
        101: "",
        102: "Καλημέρα σας, τι κάνετε σήμερα το πρωί",
        103: clean_rows[0][1].upper(),
        104: clean_rows[1][1] + " kati",
        105: f"{generate_text(rng, 20_000)} {question}",
        None: generate_text(rng, 50),
    }
    rows = [
        *clean_rows,
        clean_rows[2],
        *((doc_id, text, None, "a") for doc_id, text in texts_to_drop.items()),
    ]
    result = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, question))
        .toArrow()
        .to_pylist()
    )

    assert Counter(
        row["doc_id"] for row in result if row["source"] == "a"
    ) == dict.fromkeys(range(5), 3)
    assert Counter(row["source"] for row in result) == {"a": 15, "b": 30, None: 15}
    assert all(
        row["text"] == clean_rows[row["doc_id"]][1]
        and row["score"] == row["a.b"] == "extra"
        for row in result
    )
    assert len({(row["shard"], row["slot"]) for row in result}) == 60
    assert {row["shard"] for row in result} == set(range(24))


def test_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], "a question"))
    assert result.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    )
