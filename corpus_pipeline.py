"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the session, the previous stage's output, and the source table directory. All stages except the last
preserve the input schema. See the operator each stage calls for its handling of nulls, empty and long texts, ties and
duplicate rows. Extra columns pass through, and empty input produces empty output.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``, or with ``spark-submit``.
"""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.mixing import sample_mixture
from rollbook.llm.quality import drop_low_quality
from rollbook.llm.queries import (
    SINGLE_EPOCH_MIX,
    export_tokens,
    read_table,
    tokenizer_file,
)
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.token_files import write_token_files
from rollbook.session import build_session
from rollbook.sources.scratch import materialize, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and entire sources in which most documents fail."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, even with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights without replacement, so each is stored once in the token files."""
    return sample_mixture(docs, SINGLE_EPOCH_MIX, number_epochs=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files to the shared directory and return each document's location, length and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_token_files(
    spark: SparkSession, sf_dir: str, output_dir: str, tokenizer_dir: str | None = None
) -> dict:
    """Like ``run``, but write the token files to the new directory ``output_dir`` and return their manifest.

    Intermediate tables are cleaned up afterwards. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_file(tokenizer_dir)
    with scratch_scope(spark):
        return write_token_files(
            _apply_stages(STAGES[:-1], spark, sf_dir), output_dir, tokenizer_path
        )


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token files, and print their manifest."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder that all executors can reach")
    parser.add_argument("--tokenizer-folder", help="defaults to TOKENIZER_DIR")
    args = parser.parse_args()
    manifest = build_token_files(
        build_session("corpus-pipeline"),
        args.tables,
        args.output,
        args.tokenizer_folder,
    )
    print(json.dumps(manifest, indent=1))


if __name__ == "__main__":
    main()
