"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the corpus tables. Every stage except the last only filters rows and leaves the columns unchanged.

Null and empty texts pass the filters and are duplicates of each other, so one reaches the output, with no tokens.
Long texts are not truncated. Repeated rows are deduplicated. A null id ranks last in tie-breaks and has no near
duplicates. Empty input produces empty output, and extra columns pass through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from footfall.folders import Folder
from footfall.llm import bpe
from footfall.llm.columns import sanitize_text
from footfall.llm.decontamination import drop_leaks
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.queries import toxicity_model
from footfall.llm.tables import read_table
from footfall.llm.toxicity import drop_toxic
from footfall.session import build_session
from footfall.sources.tables import get_table_path
from footfall.workspace import materialize_to_parquet

_INPUTS_FILE = "_inputs.txt"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether the ids decode to the text)."""
    derived_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "is_lossless": col("decoded") == sanitize_text().cast("binary"),
    }
    return (
        bpe.round_trip(docs, bpe.load_vocabulary())
        .withColumns(derived_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage to ``output/<stage name>`` and return all results by stage name.

    Checkpoints are committed atomically, so a rerun after a crash resumes after the last completed stage. An
    output directory initialized from input tables with a different location or size is rejected.
    """
    folder = Folder(spark, output)
    _claim_output_folder(folder, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        if not folder.exists(name):
            with folder.temporary() as staging:
                stage(spark, docs, sf_dir).write.parquet(f"{staging.path}/{name}")
                folder.rename(f"{staging.name}/{name}", name)
        docs = results[name] = spark.read.parquet(f"{folder.path}/{name}")
    return results


def _claim_output_folder(folder: Folder, sf_dir: str) -> None:
    tables = [
        Folder(folder.spark, get_table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    ]
    manifest = "".join(f"{table.uri()} {table.size()}\n" for table in tables)
    if not folder.count("*"):
        folder.write_text(_INPUTS_FILE, manifest)
    elif not folder.exists(_INPUTS_FILE) or folder.read_text(_INPUTS_FILE) != manifest:
        raise FileExistsError(
            f"{folder.path} was not begun with the tables of {sf_dir}"
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean and tokenize a corpus. Repeat the command to resume it."
    )
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; the tokens go to its subfolder bpe",
    )
    args = parser.parse_args()
    for name, result in run_with_checkpoints(
        build_session("corpus pipeline"), args.tables, args.output
    ).items():
        print(f"{name}: {result.count():,} documents")


if __name__ == "__main__":
    main()
