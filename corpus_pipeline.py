"""Five-stage pipeline from raw documents to packed training sequences. Stages share data only through stored tables.

Each stage takes a Spark session, the previous stage's output documents, and the directory of input tables.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.jaccard import drop_near_duplicates
from candlemill.llm.packing import build_packed_sequences
from candlemill.llm.pii import default_span_model, mask_pii
from candlemill.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    WORD_END_ID,
    read_corpus_table,
    pack_with_checksums,
    train_toxicity_with_holdout,
)
from candlemill.llm.toxicity import drop_toxic
from candlemill.llm.work import WIDE_ROW_OPTIONS, written_wide
from candlemill.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(spark, sf_dir), TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII in every document without dropping any rows."""
    return mask_pii(docs, default_span_model())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of all documents into training sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = written_wide(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed sequences, padded with the end token id."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    segments_df = run(
        SparkSession.getActiveSession() or build_session("candlemill-corpus"), args.data
    )
    build_packed_sequences(segments_df, SEQUENCE_TOKENS, WORD_END_ID).write.options(
        **WIDE_ROW_OPTIONS
    ).parquet(args.output)


if __name__ == "__main__":
    main()
