"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output and the input directory. All but the last return
input rows with their columns unchanged. Nulls, empty texts and duplicate rows are handled as documented by each
stage's operator. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar import build_session
from tallystar.llm import (
    defaults,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
)
from tallystar.llm.queries import (
    load_table,
    tokenize_with_defaults,
    load_trusted_doc_ids,
)
from tallystar.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`."""
    return quality_classifier.filter_by_quality(
        docs, load_trusted_doc_ids(spark, sf_dir), defaults.QUALITY_THRESHOLD
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return quality_rules.filter_by_rules(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs, defaults.DROPPED_SIMILARITY_PCT)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep their `doc_id`."""
    weights = mixing.assign_cyclic_weights(docs, defaults.SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, defaults.MIX_SHARE, defaults.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy and assign its chunks to sequences. `packing.assemble_sequences` concatenates them."""
    return packing.pack_pieces(tokenize_with_defaults(docs), defaults.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and write its training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), args.source)).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
