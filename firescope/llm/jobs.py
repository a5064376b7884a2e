"""Each corpus operator applied to a delivered table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.html_text import extract_text
from firescope.llm.line_dedup import drop_repeated_lines
from firescope.llm.ngram_quality import quality_by_perplexity
from firescope.llm.piece_transducer import encode_documents
from firescope.llm.repetition import repetition_rules
from firescope.llm.sharding import shard_rows
from firescope.llm.shingle_join import similar_documents
from firescope.llm.source_mix import mix_sources
from firescope.llm.spelling import count_words, spelling_variants
from firescope.llm.token_files import read_token_files, write_token_files
from firescope.llm.top_scores import scaled_vectors, top_scores
from firescope.llm.warc import read_archives, write_archives
from firescope.llm.whitening import grid_vectors, whiten
from firescope.session import new_run_dir, reused
from firescope.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat or nearly repeat an earlier one, with counts of lines and removals."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of sources takes from each document, beside its source's size and target."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = mix.filter("size > 0").groupBy("doc_id", "size", "source_size", "target", "start").agg(F.sum("words").alias("taken")).drop("start")
    empty = mix.filter("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return taken.union(empty)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sets of four-word shingles that are at least 85 % similar."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt at random to 16 shards of equal row counts, with their place, size and checksum."""
    placed = shard_rows(read_table(spark, tables_dir, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of symbols, repeated lines, words and passages of each document, and whether it passes the quality rules."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole numbers."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_scores(vectors, F.col("id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them.

    The model defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of its language's good documents, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_by_perplexity(read_table(spark, tables_dir, "documents"), trusted)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, equal payloads as revisits of one response."""
    folder = new_run_dir(spark, "archives")
    manifest = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, number and checksum of every document's token ids, written to bit-packed files and read back.

    The tokenizer, one that drops white space, defaults to word_bpe_49k.json in
    the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id, by_word=True)
    return read_token_files(spark, folder, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents with the more frequent word each is probably a misspelling of.

    About one word in 200 loses a letter first, so the result also shows how
    many misspellings are led back to their word.
    """
    words = reused(count_words(read_table(spark, tables_dir, "documents"), drop_every=199))
    return spelling_variants(words)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their 32 largest principal components, each scaled to variance 1."""
    return whiten(grid_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"), components=32, missing=1_000_000)
