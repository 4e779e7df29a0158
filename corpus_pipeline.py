"""Convert raw documents into packed training sequences in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import exact_dedup, jobs, language, pii, simhash
from tillstream.sources.filesystem import Location
from tillstream.sources.workspace import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language filters are fitted on the `lang` labels. Classification uses only the text, so a
    missing or incorrect label does not drop a document. If there are no labels, every text that
    contains a letter is kept.
    """
    jobs.limit_arrow_batches(spark)
    return language.filter_known_languages(docs, language.fit_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed.

    No rows are dropped, and null text remains null.
    """
    text = F.col("text").cast("string")
    updates = {"text": pii.redact_text(text)}
    if "n_chars" in docs.columns:
        redacted_length = F.when(updates["text"] != text, F.length(updates["text"]))
        updates["n_chars"] = F.coalesce(redacted_length, "n_chars")
    return docs.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece. Null text counts as empty."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def _resolve_output_dir(spark: SparkSession, sf_dir: str, output_dir: str) -> Location:
    """Return the output location, checking the source path and size recorded on first use."""
    output_root = Location(spark, output_dir)
    documents = Location(spark, f"{sf_dir}/documents.parquet")
    manifest = output_root / "_source.json"
    metadata = {"path": documents.path, "bytes": documents.size()}
    if not manifest.exists():
        manifest.write_json(metadata)
    elif manifest.read_json() != metadata:
        raise ValueError(
            f"{output_root} was made from other documents; write to a new folder"
        )
    return output_root


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet after each stage.

    If `output_dir` is set, each stage's output is kept there under the stage name, and a rerun
    resumes after the last completed stage. Otherwise, each intermediate output is discarded as soon
    as the next is written.
    """
    is_scratch = output_dir is None
    output_root = (
        scratch_folder(spark)
        if is_scratch
        else _resolve_output_dir(spark, sf_dir, output_dir)
    )
    docs = jobs.read_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        if not (output := output_root / name).exists():
            staging_dir = output.beside("staged")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output)
        if is_scratch and previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
