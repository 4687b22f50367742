"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.batches import sanitized_text
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.encoding import tokenizer_path
from candlemill.llm.jaccard import cluster_by_jaccard
from candlemill.llm.packing import pack_documents
from candlemill.llm.pii import PATTERN_KINDS, default_span_model, find_pii
from candlemill.llm.sharding import assign_hilbert_shards
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.token_files import read_token_files, write_token_files
from candlemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from candlemill.session import new_work_dir
from candlemill.sources.tables import table_path

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
CONTEXT_TOKENS = 1024
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and length.

    A document's ``size`` is its UTF-8 byte length plus one for a separator.
    """
    text_bytes = sanitized_text().cast("binary")
    summary_cols = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    metadata_df = read_corpus_table(spark, data_dir).select(
        "doc_id", "lang", "source", "n_chars", *summary_cols
    )
    sharded_df = assign_hilbert_shards(
        metadata_df,
        ["lang", "source", "n_chars"],
        NUM_SHARDS,
        tie_breaks=["text_crc32", "doc_id"],
    )
    balance_mode_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode_col,
        "shard",
        "slot",
        grown_shard_col,
        "curve_index",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    return count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_path(BYTE_VOCABULARY),
        CONTEXT_TOKENS,
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    path = new_work_dir(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_path(BYTE_VOCABULARY),
        BYTE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_with_checksums(read_corpus_table(spark, data_dir)).drop("ids")


def pack_with_checksums(documents_df: DataFrame) -> DataFrame:
    """Pack ``documents_df`` and return each piece with its token ``ids`` and their checksum."""
    pieces_df = pack_documents(
        documents_df, tokenizer_path(WORD_VOCABULARY), SEQUENCE_TOKENS, WORD_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all ``spans`` as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir), default_span_model()).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_with_holdout(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the documents and two thirds of their labels, holding out the rest for evaluation."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir), train_labels_df)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
