"""Tests for edge cases produced by joins and web crawls: duplicate column names and invalid UTF-8."""

from answermill.llm import pii, warc_reader
from answermill.llm.corpus import join_on_document_key, document_key
from answermill.llm.warc_writer import write_archives
from tests.llm.support import make_df
from tests.support import assert_same_rows


def test_join_on_document_key_preserves_duplicate_column_names(spark):
    docs = spark.sql(
        "SELECT 1L AS doc_id, 't' AS text, 2 AS twice, 3 AS twice, 'own' AS Verdict"
    )
    annotations = docs.select(document_key(), docs.doc_id.alias("verdict"))
    joined = join_on_document_key(docs, annotations, "inner", once=True)
    assert joined.columns == ["doc_id", "text", "twice", "twice", "verdict"]
    assert joined.collect() == [(1, "t", 2, 3, 1)]
    assert (
        join_on_document_key(docs, annotations, "left_semi").collect() == docs.collect()
    )


def test_redacts_pii_in_invalid_utf8_text(spark):
    # The email address is synthetic, and the text is intentionally malformed.
    docs = make_df(
        spark, [(b"caf\xe9 \xed\xa0 a@b.example!",)], "text binary"
    ).selectExpr("string(text) AS text")
    detected = pii.detect_pii(docs, pii.fit_on_synthetic_data(docs, lines=50))
    redacted = pii.redact(
        detected.withColumn("spans", pii.filter_pattern_spans("spans"))
    )
    assert redacted.first().text == "caf\ufffd \ufffd\ufffd [EMAIL]!"


def test_warc_round_trip_preserves_invalid_utf8_payload(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, b"https://a.example/\xe9", b"<p>caf\xe9")],
        "page_id long, url binary, html binary",
    )
    archives = write_archives(
        pages.selectExpr("page_id", "string(url) url", "string(html) html"),
        str(tmp_path),
    )
    records = warc_reader.read_records(warc_reader.locate_records(archives))
    assert_same_rows(
        records.select("url", "payload"),
        [("https://a.example/%EF%BF%BD", b"<p>caf\xe9")],
    )
