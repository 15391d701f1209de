"""Turn raw documents into a mixed, tokenised training corpus, stage by stage.

``run`` takes the documents of a folder of tables through all stages; every stage's result is stored as
Parquet on the shared storage and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.exact_dedup import drop_exact_duplicates
from marketmood.llm.jaccard_join import near_duplicates
from marketmood.llm.pieces import encode_pieces
from marketmood.llm.source_mix import mixed_documents
from marketmood.llm.toxicity import score_toxicity, train_toxicity
from marketmood.session import run_dir
from marketmood.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't more likely toxic than not."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return score_toxicity(rows, model).where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and those without an id."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those that it doesn't reach go."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document: ``doc_id, source, n_pieces, ids``."""
    return encode_pieces(docs.select("doc_id", "source", "text")).select("doc_id", "source", F.size("ids").alias("n_pieces"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_weight),
    ("pieces", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's stored result."""
    base = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for turn, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{turn}")
        docs = spark.read.parquet(f"{base}/{turn}")
    return docs
