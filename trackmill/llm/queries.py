"""Jobs that run each operator on a corpus folder and return one summary row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import bpe, warc
from trackmill.llm.decontamination import find_contamination
from trackmill.llm.html_extraction import extract_main_text
from trackmill.llm.quality_classifier import fit_quality_model
from trackmill.llm.quality_rules import fit_label_model
from trackmill.llm.repeats import remove_repeats
from trackmill.llm.runtime import materialize
from trackmill.llm.signals import with_signals
from trackmill.llm.simhash import near_duplicate_groups
from trackmill.llm.tables import default_tokenizer_path, read_table
from trackmill.llm.toxicity import fit_toxicity_model
from trackmill.storage.scratch import new_scratch_folder

THRESHOLD = 0.7


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _total_span_length_sql(spans_column: str) -> str:
    return f"aggregate({spans_column}, 0L, (total, span) -> total + span.stop - span.start)"


def _is_held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each page."""
    extracted_df = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, folder), tokenizer_file or default_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 200 bytes, and hash the remaining bytes."""
    return remove_repeats(_read_documents(spark, folder), min_bytes=200).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_total_span_length_sql('removed_spans')} AS n_bytes",
        f"{_total_span_length_sql('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        window_words=10,
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        f"{_total_span_length_sql('hit_spans')} AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_spans) > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text statistics and whether the rule-based label model keeps it."""
    signals = materialize(with_signals(_read_documents(spark, folder)).drop("text"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = fit_label_model(signals).judge(signals)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return each page's metadata."""
    archive_dir = archive_dir or new_scratch_folder(spark, "archive").path
    warc.write_warc(
        read_table(spark, folder, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = warc.read_warc(spark, archive_dir).selectExpr(
        "record_type",
        "record_id",
        "refers_to",
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
    )
    return warc.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the IDs are held out for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by positive-unlabelled learning. Labels for a quarter of the IDs are held out."""
    signals = materialize(with_signals(_read_documents(spark, folder)).drop("text"))
    held_out = _is_held_out(folds=4, fold=2)
    positive_labels = read_table(spark, folder, "labels").where(
        ~held_out & (F.col("quality") == 1)
    )
    training_df = signals.join(
        positive_labels.selectExpr("doc_id", "true AS trusted").distinct(),
        "doc_id",
        "left",
    )
    return _select_predictions(
        fit_quality_model(training_df, F.col("trusted")).score(signals), held_out
    )
