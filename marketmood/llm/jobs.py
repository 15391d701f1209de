"""Jobs over a folder of tables: each reads its whole table and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.backoff_model import score_texts
from marketmood.llm.conversation_trie import conversation_trie, end_digests
from marketmood.llm.decontamination import contaminated_words
from marketmood.llm.exact_dedup import exact_duplicates
from marketmood.llm.jaccard_join import near_duplicates
from marketmood.llm.license_scan import scan_licenses
from marketmood.llm.main_text import main_text
from marketmood.llm.merkle_manifest import fold_proof, merkle_proofs, siblings
from marketmood.llm.pieces import encode_pieces
from marketmood.llm.source_mix import taken_words
from marketmood.llm.toxicity import score_toxicity, train_toxicity
from marketmood.llm.url_filter import judge_urls, rule_table
from marketmood.llm.vector_search import top_k
from marketmood.sources.tables import read_table


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """Fixed fold of a row by its id; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed: ``page_id, host, path, rule, verdict``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document: ``doc_id, n_shingles, component_id``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``."""
    return main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of them:
    ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"), learn_from=fold(5) != 0)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts:
    ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector: ``query_id, rank, vec_id, score``."""
    return top_k(read_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in documents: ``doc_id, license, containment, shingles``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document by a model of nine tenths of them: ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``."""
    return score_texts(read_table(spark, tables_dir, "documents"), fold(10) != 0)


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of sources by weight takes of each document:
    ``doc_id, size, source_size, target, taken`` (and ``source``)."""
    return taken_words(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text:
    ``doc_id, n_pieces, ids, intact``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, intact_col="intact").select("doc_id", F.size("ids").alias("n_pieces"), "ids", "intact")


def audited_documents(docs: DataFrame) -> DataFrame:
    """Check a received copy of ``docs``, which differs in ``received_n_chars`` at most, against the Merkle
    root of the originals: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``."""
    proofs = merkle_proofs(docs, ["doc_id", "source", "lang", "n_chars", "text"], received={"n_chars": "received_n_chars"})
    folded = proofs.withColumn("folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def shared_openings(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of conversations: ``conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256``. ``conv_ids`` lists all conversations, also those without turns."""
    trie = conversation_trie(turns, conv_ids)
    return trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
