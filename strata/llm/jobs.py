"""The operators of this package applied to whole input tables.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns
one row per document, page, piece or match.  The operators themselves take and
return DataFrames and keep texts, spans and token ids; jobs reduce those to digests
that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, harmonic, language, licenses, lines, neighbours, packing, quality, ranking, simhash, spelling, toxicity, urls
from strata.sources.tables import ensure_checkpoint_dir, read_table

HOST_RULES = (
    urls.HostRule("allow", "com"),
    urls.HostRule("block", "example.com", "/en/"),
    urls.HostRule("allow", "www.example.com", "/en/"),
    urls.HostRule("block", "net", "/es/"),
    urls.HostRule("block", "net", "/fr/"),
)
BASE_NOTICES = (
    licenses.Notice("gnu general public license", "gpl", exact=True),
    licenses.Notice("apache license", "apache", exact=True),
    licenses.Notice("cc by", "cc-by", exact=True),
    licenses.Notice("mit license", "mit", exact=True),
)
TOXIC_FROM = 0.7


def _fold(key: str, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 by which rows are held out."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def _tokenizer_file(name: str, folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL, and the host rule that decided."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", HOST_RULES).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out), "text", "lang")
    found = language.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), "text", model)
    return found.drop("text")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when lines that earlier ones hold are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = lines.drop_repeated_lines(docs, "doc_id", "text")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), "doc_id", "text", BASE_NOTICES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    lexicon = toxicity.fit_lexicon(docs, labels, "doc_id", "text", "toxic")
    found = toxicity.with_toxicity(docs, "text", lexicon)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "burden")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs, "text", lang_col="lang").drop("text", "lang")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text) and their places in sequences."""
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = _tokenizer_file("word_bpe_49k.json", tokenizer_folder)
    pieces = packing.tokenised_pieces(docs, "doc_id", "text", vocabulary)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4096."""
    return pack_documents(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document through byte-level BPE and back."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, "text", ranks).drop("text")
    decoded = bpe.decode(encoded, "token_ids", ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their likely correct forms.  One run in 31 is
    damaged first, so that the forms can be told to be right."""
    words = spelling.count_words(read_table(spark, folder, "documents"), "doc_id", "text", damage_every=31)
    return spelling.with_roots(spelling.near_words(words)).select("word", "form", "root", "n", "n_near", "form_n")


def harmonic_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as token sequences without padding, packed where they are read."""
    docs = read_table(spark, folder, "documents")
    pieces = harmonic.pack_harmonic(docs, "doc_id", "text", _tokenizer_file("word_bpe_49k.json", tokenizer_folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    items, docs = read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents")
    return ranking.top_documents(items, docs, query_id="item_id", query_text="text", id_col="doc_id", text_col="text")
