"""Queries that apply the corpus operators to the tables in a data directory, with reference SQL where available.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html). Tokenizer files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size, substring_index

from tapemill.files.scratch import create_scratch_folder
from tapemill.llm.exact_dedup import mark_exact_duplicates
from tapemill.llm.frames import text_or_empty
from tapemill.llm.jaccard import find_similarity_components
from tapemill.llm.language import fit_language_model, identify_languages
from tapemill.llm.mixing import mix_sources, word_count
from tapemill.llm.neighbours import find_nearest_neighbours
from tapemill.llm.packing import tokenize_and_chunk, pack_chunks
from tapemill.llm.pretokens import resolve_tokenizer_path
from tapemill.llm.repeats import remove_duplicate_substrings
from tapemill.llm.sharding import assign_shards
from tapemill.llm.token_counts import count_tokens
from tapemill.llm.warc import read_warc, write_warc
from tapemill.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length ``limit``."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Deduplicate substrings of ``length`` bytes and return each document's removal counts and output hash."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir), length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Split the corpus into ``num_shards`` shards of roughly equal bytes and return each document's shard and slot.

    This sharding strategy (``law``) does not define a reassignment for an added shard, so ``grown_shard`` is null.
    """
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", crc32(text_or_empty("text")).alias("text_crc32")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, num_shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           row_number() OVER (PARTITION BY coalesce(html, '') ORDER BY page_id) > 1 AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM payloads
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``out_dir``, deduplicating payloads, and read the records back."""
    archive_dir = f"{out_dir or create_scratch_folder(spark).path}/archives"
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, one row per draw, using the corpus word count as the budget."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(docs, col("n_tokens"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the corpus."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Apply `build_sequence_layout` to all documents."""
    return build_sequence_layout(read_corpus(spark, data_dir), tokenizer_dir)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of `SEQUENCE_TOKENS` and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS s
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(s) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared o JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * o.n >= 85 * (a.n + b.n - o.n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def jaccard_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate connected component."""
    components = find_similarity_components(
        read_corpus(spark, data_dir), shingle_words=shingle_words, threshold=threshold
    )
    return components.select("doc_id", "n_shingles", "component_id")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the one with the largest id in each group as kept."""
    digest = sha2(text_or_empty("text"), 256).alias("text_sha256")
    marked_docs = mark_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text", digest), keep="largest"
    )
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
