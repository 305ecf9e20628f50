"""Queries that run each corpus operator on a corpus directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from touchline.llm import quality_rules, warc
from touchline.llm.decontamination import find_overlaps
from touchline.llm.jaccard_join import find_similarity_components
from touchline.llm.language import identify_languages, fit_language_profiles
from touchline.llm.packing import pack_documents
from touchline.llm.quality_classifier import fit_quality_model, score_quality
from touchline.llm.sharding import assign_shards
from touchline.llm.tables import read_table
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokenizer import id_count, tokenize, resolve_tokenizer_path
from touchline.llm.toxicity import fit_tagger_on_labels, tag_toxic_spans
from touchline.operators.projections import project
from touchline.sources.scratch import get_checkpoint_dir

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    docs = read_table(spark, corpus_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics and flags for failing the base rules and passing all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_rules(
        read_table(spark, corpus_dir, "documents"), report=metrics
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    is_repetitive = 100 * num_repeated > quality_rules.MAX_REPEATED_PERCENT * num_words
    base_failed = (num_words < quality_rules.MIN_WORDS) | is_repetitive
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def shuffled_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot in a shuffle into 40 shards balanced by row count."""
    utf8 = coalesce("text", lit("")).cast("binary")
    size = octet_length(utf8).cast("bigint") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, corpus_dir, "documents")
    rows = project(docs, "doc_id", size=size, text_crc32=crc32(utf8))
    return assign_shards(rows, NUM_SHARDS).select(
        *rows.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate them and read back each page's record."""
    output_path = get_checkpoint_dir(spark).child_until_exit("archives").path
    with get_checkpoint_dir(spark).temporary_child("crawl") as crawl_dir:
        warc.write_archives(read_table(spark, corpus_dir, "pages"), crawl_dir.path)
        warc.deduplicate_archives(spark, crawl_dir.path, output_path)
    records = warc.resolve_revisits(warc.read_archives(spark, output_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity of 5-word shingles."""
    return find_similarity_components(read_table(spark, corpus_dir, "documents"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, of=5)
    tagger = fit_tagger_on_labels(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    num_spans = F.size("spans").alias("n_spans")
    return tag_toxic_spans(docs, tagger).select(
        "doc_id", held_out, "score", predicted, num_spans
    )


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find benchmark passages that appear in documents. Uncontaminated documents are omitted."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark)


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all token ids to Huffman-coded files and read back each document's position."""
    docs = read_table(spark, corpus_dir, "documents")
    output_path = get_checkpoint_dir(spark).child_until_exit("tokens").path
    write_token_files(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID),
        output_path,
    )
    stored = read_token_files(spark, output_path)
    return project(
        stored, "doc_id", "start", n_tokens=id_count("ids"), ids_crc32=crc32("ids")
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, of=4)
    profiles = fit_language_profiles(docs.where(~held_out))
    return identify_languages(docs, profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
