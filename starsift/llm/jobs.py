"""Jobs that run the corpus operators with default settings on the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import quality, warc
from starsift.llm.edit_embedding import EditEmbedding
from starsift.llm.jaccard import JaccardJoin
from starsift.llm.language_id import LanguageIdentifier
from starsift.llm.licenses import LicenseScanner
from starsift.llm.packing import SequencePacker
from starsift.llm.sentence_pieces import SentencePieceCodec
from starsift.llm.span_dedup import SpanDeduplicator
from starsift.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from starsift.sources.scratch import materialize
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts

BPE_VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity (>= 0.8 on five-word shingles) and count links."""
    return (
        JaccardJoin()
        .components(read_texts(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by character edit distance."""
    return EditEmbedding().near_duplicates(read_texts(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record metadata.

    Any bytes skipped by the reader are written to ``quarantine``.
    """
    store = Store.open(spark, output_dir, "archives")
    with store.publish("archives") as archive_dir:
        warc.write_archives(read_texts(spark, data_dir, "pages"), archive_dir)

    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    entries_df = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    entries_df = materialize(entries_df.drop("headers", "payload"))
    store.write("quarantine", warc.gaps(entries_df))
    resolved_df = warc.resolve_revisits(warc.records(entries_df), *payload_cols)
    return resolved_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def salvage_archives(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover readable records from a directory of WARC files and report corruption per file.

    Records and gaps are written to ``entries``; the gaps are also written to ``quarantine``.
    """
    store = Store.open(spark, output_dir, "salvage")
    entries_df = store.write("entries", warc.read_archives(spark, archive_dir))
    store.write("quarantine", warc.gaps(entries_df))
    return warc.damage_report(entries_df)


def judge_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply quality rules calibrated on the labels to bound the false rejection rate per language.

    The selected cutoff levels and their supporting statistics are written to ``certificates``.
    """
    docs_df = read_texts(spark, data_dir, "documents")
    metrics_df = materialize(quality.measure(docs_df, keep=["doc_id", "lang"]))
    quality_filter = quality.QualityFilter.calibrate(
        metrics_df, read_table(spark, data_dir, "labels")
    )
    Store.open(spark, output_dir, "quality").write(
        "certificates", quality_filter.certificates
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result_cols = ["kept", "broken_rules", "cutoff_level", "risk_bound"]
    return quality_filter.judge(metrics_df).select("doc_id", *base_cols, *result_cols)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on an 80% training split and predict every document's language."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = model.predict(
        read_texts(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    codec = SentencePieceCodec(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded_df = codec.encode(
        read_texts(spark, data_dir, "documents"), keep=["doc_id"], verify=True
    )
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("long"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    scanned_df = LicenseScanner().scan(
        read_texts(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return scanned_df.select("doc_id", "license", "dice", "matches")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's tokens to 2,048-token sequences, with a checksum for each piece."""
    packer = SequencePacker()
    tokenizer = JsonTokenizer(
        resolve_tokenizer_path(BPE_VOCABULARY_FILE, tokenizer_dir)
    )
    pieces_df = packer.cut(read_texts(spark, data_dir, "documents"), tokenizer)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packer.place(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence of each."""
    docs_df = read_texts(spark, data_dir, "documents")
    return SpanDeduplicator().apply(docs_df.select("doc_id", "text"))
