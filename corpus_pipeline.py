"""Prepare the ``documents`` table for training: filter, deduplicate, redact, mix and encode.

Each stage takes the documents that the one before kept and returns a table with the same columns; the last returns their
piece ids. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import curriculum, jobs, piece_sampling, quality_rules, secrets, set_join
from tallyline.llm.tables import without, written
from tallyline.session import fresh_workspace
from tallyline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.good_texts(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word shingles that are 0.8 similar or more."""
    groups = set_join.similar_texts(docs, width=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return without(docs, "doc_id", others)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in the texts. Every document stays; ``n_chars`` follows the text."""
    masked = secrets.redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks; one taken twice comes up twice.

    Rows are sorted by ``position``, the time in training at which they come up. It stays as a column, since files read back
    later come in any order.
    """
    plan = curriculum.curriculum(docs, docs.columns)
    taken = plan.select("document", F.explode("positions").alias("position"))
    return taken.orderBy("position", "document.doc_id").select("document.*", "position")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text, in a sampled segmentation, with its ``position`` in training if it has one. A document that comes
    up again is cut in another way."""
    use = F.struct(*[c for c in ("doc_id", "position") if c in docs.columns])
    return piece_sampling.sampled_pieces(docs.withColumn("use", use), jobs.piece_model(), id_column="use").select("use.*", "pieces")


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    folder = fresh_workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
