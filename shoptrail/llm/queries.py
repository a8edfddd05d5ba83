"""Runnable corpus jobs: each takes ``(spark, folder)``, where ``folder`` holds
the input tables as ``<name>.parquet``, and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    chat, decontamination, fingerprints, licenses, merkle, packing, personal_data, quality,
    secret_scan, simhash, token_files, warc, whitening)
from shoptrail.llm.spans import count_kind, spans_text
from shoptrail.session import run_dir

TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, containment``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (decontamination.with_leaks(docs, _table(spark, folder, "benchmark"))
            .select("doc_id", F.inline("leaks")))


def held_out(doc_id: str = "doc_id"):
    """The quarter of the ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; learnt from
    the labels of documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = quality.train(docs, _table(spark, folder, "labels").where(~held_out()))
    return (quality.with_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as files of equal-length token sequences and read
    back: ``doc_id, start, n_tokens, ids_crc32``."""
    index = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer(),
                                          run_dir(spark, "token-files"), end_id=2)
    return (token_files.read_token_files(index)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, keep_text=False)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    places = packing.packed(_table(spark, folder, "documents"), _tokenizer(), end_id=0)
    return places.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def _digest(spans: str, kinds: tuple[str, ...]) -> list:
    """Counts per kind, and a digest of the spans."""
    return [*(count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds),
            F.sha2(spans_text(F.col(spans)), 256).alias("base_sha256")]


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: ``doc_id``, counts of the known forms,
    ``base_sha256`` of their spans and ``spans``, all that were found."""
    found = secret_scan.with_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest("known_secrets", secret_scan.BASE_KINDS),
                        spans_text(F.col("secrets")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: ``doc_id``, counts per kind,
    ``base_sha256`` of their spans, ``spans``, and ``scores`` in the same order."""
    found = personal_data.with_personal_data(
        _table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest("known_data", personal_data.BASE_KINDS),
                        spans_text(F.col("personal_data")).alias("spans"),
                        F.col("personal_data.score").alias("scores"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, licences, licence_sentences`` for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.with_licences(docs).select("doc_id", "licences", "licence_sentences")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near an edited copy and the next
    document are to it."""
    return fingerprints.compared_fingerprints(_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``conv_id, n_turns, text`` of every conversation that begins no longer one."""
    return chat.rendered_conversations(_table(spark, folder, "conversations"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written as WARC archives and read back: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``."""
    files = warc.write_warc(_table(spark, folder, "pages"), run_dir(spark, "page-archives"))
    return (warc.read_warc(files, with_payload=False).where("problem IS NULL")
            .select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast("long")))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked against a manifest of all, a fifth of them after their
    texts were put in lower case: ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return merkle.audited(_table(spark, folder, "documents"), run_dir(spark, "manifest"),
                          {"text": text})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    path = run_dir(spark, "whitened")
    whitening.whitened(rows, model).drop("embedding").write.parquet(path)
    found = spark.read.parquet(path)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    error = whitening.identity_error(found, len(model.explained))
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"),
                    F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("i")).alias("explained"),
                    F.lit(error).alias("identity_error")))
