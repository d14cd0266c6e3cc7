"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the last
preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import bpe
from trackmill.llm.decontamination import drop_contaminated
from trackmill.llm.quality_rules import drop_low_quality
from trackmill.llm.repeats import remove_repeats
from trackmill.llm.runtime import materialize
from trackmill.llm.simhash import drop_near_duplicates
from trackmill.llm.tables import default_tokenizer_path, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least 200 bytes, and drop documents that become blank."""
    nested_df = docs.select(F.struct("*").alias("doc"))
    deduped_df = remove_repeats(
        nested_df, min_bytes=200, id_column="doc.doc_id", text_column="doc.text"
    )
    is_unchanged = F.size("removed_spans") == 0
    updated_doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.where(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a 10-word n-gram with the benchmark."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, a checksum that lets a loader verify its decoder."""
    encoded_df = bpe.round_trip(docs, default_tokenizer_path())
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
