"""Tests for the predefined corpus queries on the sample tables."""

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rideshed.llm import queries
from tests.llm.corpora import assert_leading_columns_match_sql
from tests.llm.test_simhash import reference_simhash
from tests.support.compare import collect_rows


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("name", ["exact_dedup", "decontamination", "substring_dedup"])
def test_query_matches_reference_sql(spark, small_folder, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_leading_columns_match_sql(
        getattr(queries, name)(spark, small_folder), sql, small_folder
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_folder):
    languages = read_column_by_id(medium_folder, "documents", "lang")
    held_out = queries.language_id(spark, medium_folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == languages[row.doc_id] and not row.rejected for row in held_out
    ) > 0.98 * len(held_out)


def test_toxicity_detects_held_out_toxic_documents(spark, medium_folder):
    labels = read_column_by_id(medium_folder, "labels", "toxic")
    held_out = queries.toxicity(spark, medium_folder).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
    )


def test_license_scan_flags_exactly_the_documents_with_a_notice(spark, medium_folder):
    texts = read_column_by_id(medium_folder, "documents", "text")
    licensed_ids = {
        row.doc_id
        for row in queries.license_scan(spark, medium_folder).dropna().collect()
    }
    assert licensed_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)licensed? |License\\.|rights reserved", text)
    }


def test_html_extraction_returns_article_text(spark, medium_folder):
    pages = read_column_by_id(medium_folder, "pages", "html")
    for page_id, _, text, n_chars in collect_rows(
        queries.html_extraction(spark, medium_folder)
    ):
        article = re.search("(?s)<article>(.*)</article>", pages.pop(page_id))[1]
        assert text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        ) and n_chars == len(text)
    assert not pages


def test_fingerprints_are_sixteen_hex_digits(spark, small_folder):
    texts = read_column_by_id(small_folder, "documents", "text")
    actual = dict(
        collect_rows(queries.simhash_dedup(spark, small_folder).drop("component_id"))
    )
    assert actual == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_sharding_preserves_every_document(spark, small_folder):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(small_folder, "documents", "text").items()
    }
    actual = collect_rows(queries.sharding(spark, small_folder).drop("shard", "slot"))
    assert sorted(actual) == sorted(
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts.items()
    )
