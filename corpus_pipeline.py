"""From raw documents to token ids of a training mix.

``STAGES`` are applied in order.  Each gets all that the one before it kept,
written as Parquet and read again, and returns documents with their columns;
the last returns the ids of each text.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import languages, mixing, near_copies, sentence_pieces, toxicity
from rivulet.session import build_session, run_folder
from rivulet.sources.tables import read_table

#: Average share by which the n-grams of an accepted text may be out of place.
MOST_OUT_OF_PLACE = 0.85


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    scorer = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.civil(docs, scorer)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that is known; their ``lang`` stays as it is."""
    return languages.in_known_language(docs, languages.fit(docs), MOST_OUT_OF_PLACE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.  Rows that repeat an id and
    text are copies too; different texts that share an id are not.

    Each pair of id and text gets a number that grows with the id.  The numbers
    are written, so that they are the same whenever they are read.
    """
    pairs = (docs.where("doc_id is not null").withColumn("_text", F.xxhash64("text")).repartitionByRange("doc_id", "_text")
             .dropDuplicates(["doc_id", "_text", "text"]).sortWithinPartitions("doc_id", "_text")
             .withColumn("_number", F.monotonically_increasing_id()).drop("_text"))
    folder = run_folder(spark, "numbered")
    pairs.write.parquet(folder)
    pairs = spark.read.schema(pairs.schema).parquet(folder)
    kept = near_copies.near_copies(pairs, "_number").where("kept").select(F.col("doc_id").alias("_number"))
    return pairs.join(kept, "_number", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs, into="_mixed")
    return (mixed.where("_mixed.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mixed.copies"))))
            .select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of the pieces of each text."""
    return sentence_pieces.encode(docs, sentence_pieces.model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", keep_civil),
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` in ``sf_dir``; what each returns is
    written to the session's checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
