"""From raw documents to token ids for language-model training, in five stages.

Each stage takes all documents that the stage before it kept and gives back all of their
columns, whatever their names; the last adds their ids. ``run`` writes every stage's result
and reads it again, so that a lost executor never costs more than the stage at work.

Null and empty texts have no letters, so the first stage drops them; the other stages would
keep them as they are. Repeated rows count as near-duplicates if their ids differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.decontaminate import remove_passages
from thermoguard.llm.language_id import fit_language_model, identify_language
from thermoguard.llm.pieces import read_model, with_pieces
from thermoguard.llm.secrets import remove_secrets
from thermoguard.llm.simhash import near_duplicates
from thermoguard.llm.storage import BATCH_SETTING, BYTES_PER_BATCH, small_batches, stored, table


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, str(BYTES_PER_BATCH))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language of the corpus."""
    _small_batches(spark)
    own = docs.select(F.struct("*").alias("row"), "text")
    return identify_language(own, fit_language_model(docs)).where("NOT rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates."""
    _small_batches(spark)
    others = near_duplicates(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that mostly consist of them."""
    _small_batches(spark)
    return _measured(remove_passages(docs, table(spark, data_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a placeholder."""
    _small_batches(spark)
    return _measured(remove_secrets(docs))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text and their number, as ``ids`` and ``n_ids``, which replace columns of these names."""
    _small_batches(spark)
    own = docs.drop("ids", "n_ids").select(F.struct("*").alias("row"), "text")
    return with_pieces(own, read_model()).select("row.*", "ids", "n_ids")


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
