"""Corpus queries of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import decontamination, exact_dedup, filter_audit, language, main_text, mixing, personal_data, secrets, sentence_pieces, similarity_join, token_shards, url_filter
from chainlake.sources.tables import read_table

DOCUMENT_END = 2


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition from ``folder``, by default the one in the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a SentencePiece model file in ``folder``, by default the one in the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shared word shingles."""
    found = similarity_join.similarity_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def token_table(documents: DataFrame) -> DataFrame:
    """Write documents as token shards and describe each one as read back from them."""
    shards = token_shards.write_shards(documents, tokenizer_json(), DOCUMENT_END)
    return token_shards.read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the shards, with a checksum of them."""
    return token_table(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", language.held_out())
    model = language.train(documents.where(F.col("doc_id").isNotNull() & ~F.col("held_out")))
    return language.identify(documents, model, ["doc_id", "held_out"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the best matching window."""
    found = decontamination.contaminated_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("row_key")


def _joined(spans: str) -> str:
    """SQL for ``kind:start:end`` of all spans, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def span_digest(found: DataFrame, kinds: list[str], basic: str = "true") -> DataFrame:
    """Counts of the basic spans by kind, a checksum of them, and all spans as text.

    Basic spans are of one of ``kinds`` and meet the condition ``basic`` on the span ``s``.
    """
    chosen = "filter(spans, s -> s.kind IN ({}) AND {})".format(", ".join(f"'{k}'" for k in kinds), basic)
    counts = [F.expr(f"cast(size(filter({chosen}, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.expr(f"sha2({_joined(chosen)}, 256)").alias("base_sha256"),
                        F.expr(_joined("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in each document."""
    return span_digest(secrets.find_secrets(read_table(spark, data_dir, "documents")), ["assign", "access", "hex"])


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


#: Host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers found in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return span_digest(found, ["email", "ip", "card", "phone"], "NOT s.learned")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    found = main_text.extract_main_text(pages, main_text.train(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of pieces of each document, with checksums of its ids and of the text decoded from them."""
    model = piece_model()
    decoded = sentence_pieces.decode_ids(sentence_pieces.encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can be applied in."""
    return filter_audit.audit_orders(filter_audit.count_failures(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
