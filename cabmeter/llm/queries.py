"""The corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.common import read_table
from cabmeter.llm.cover_tree import near_duplicate_vectors
from cabmeter.llm.fill_middle import fill_middle, restored_text
from cabmeter.llm.html_text import extract_main_text
from cabmeter.llm.lexical_search import search_documents
from cabmeter.llm.licenses import scan_licenses
from cabmeter.llm.line_dedup import drop_boilerplate
from cabmeter.llm.lm_scoring import cross_entropy_scores
from cabmeter.llm.packing import pack_documents
from cabmeter.llm.pieces import decode_pieces, encode_sampled
from cabmeter.llm.simhash import near_duplicate_groups
from cabmeter.llm.topk import top_matches
from cabmeter.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from cabmeter.llm.warc import read_archive, write_archive
from cabmeter.session import new_run_dir

#: Documents of at least this toxicity are toxic.
TOXIC = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def byte_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest other vectors of every fiftieth vector id."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """A model learned from the labels that are not held out."""
    return learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a model that never saw the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_passages",
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their source's headers and footers and the lines that over a tenth of its documents share."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"), host="source", max_ratio=0.1, min_pages=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1,024 tokens."""
    return packing_report(read_table(spark, data_dir, "documents"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and give a checksum of each piece's ids in place of the ids."""
    return packed_pieces(docs).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and give each piece's token ids and their checksum."""
    pieces = pack_documents(docs, byte_vocabulary(), room=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in a new run folder, and list the records read back from them."""
    path = f"{new_run_dir(spark, 'archive')}/pages"
    write_archive(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    records = read_archive(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to the good ones than to the corpus at large.

    The target model learns from documents labelled as good, except held-out ones.
    """
    good = read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & ~held_out())
    return cross_entropy_scores(read_table(spark, data_dir, "documents"), good)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the text decoded from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_sampled(docs, piece_model()).select("doc_id", "pieces")
    return decode_pieces(encoded, piece_model())


def middle_filled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at line ends for fill-in-the-middle training, and checksums of the result and of the text rebuilt from it."""
    filled = fill_middle(read_table(spark, data_dir, "documents"), unit="line", seed=7, percent=100, suffix_first=50)
    return filled.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the four most common phrases."""
    phrases = F.filter("found", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["first_word"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"), "score",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return search_documents(docs, items, k=20, query_id="item_id")
