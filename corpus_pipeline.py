"""Turn raw documents into packed training sequences: filter by language, deduplicate, mix sources and pack.

Each stage consumes the previous stage's output, and all stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemill.llm.exact_dedup import mark_exact_duplicates
from tapemill.llm.frames import column_named, materialize_and_release_shuffles
from tapemill.llm.jaccard import drop_near_duplicates
from tapemill.llm.language import fit_language_model, identify_languages
from tapemill.llm.mixing import mix_sources, word_count
from tapemill.llm.queries import read_corpus, build_sequence_layout


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that have no letters or are ambiguous."""
    predictions = identify_languages(
        _alias_passthrough_columns(docs, "text"), fit_language_model(docs)
    )
    return _restore_columns(predictions.filter(~col("ambiguous")), docs, "text")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id. Null text is treated as an empty string."""
    marked = mark_exact_duplicates(_alias_passthrough_columns(docs, "doc_id", "text"))
    return _restore_columns(marked.filter("kept"), docs, "doc_id", "text")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text per near-duplicate cluster (Jaccard 0.8 on five-word shingles). Texts with no words never match."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Rows with a null source count as a separate source."""
    required = ("doc_id", "text", "source")
    return _restore_columns(
        mix_sources(_alias_passthrough_columns(docs, *required), word_count()),
        docs,
        *required,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including repeated rows, a position in a training sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", even_out_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame, *required: str) -> DataFrame:
    """Alias every column not in ``required`` so that operator output columns cannot overwrite it."""
    columns = enumerate(docs.columns)
    return docs.select(
        *(
            name if name in required else column_named(name).alias(f"stowed_{n}")
            for n, name in columns
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame, *required: str) -> DataFrame:
    return df.select(_alias_passthrough_columns(docs, *required).columns).toDF(
        *docs.columns
    )
