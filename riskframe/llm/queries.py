"""Jobs over the text tables of a data folder: one function for each, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    bpe, centroids, decontaminate, exact, fingerprints, licenses, lm, quality, secrets, simhash, toxicity, warc, whitening)
from riskframe.llm.text import fold, table
from riskframe.session import table_path

THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BITS = 4, 4
VOCABULARY = "byte_bpe_50k.json"
CENTROIDS, ROUNDS = 16, 3
COMPONENTS = 32


def _held_out(folds: int, number: int) -> Column:
    """Whether a document is kept from learning; one without an id is."""
    return F.coalesce(fold("doc_id", folds) == number, F.lit(True)).alias("held_out")


def _decided(scores: DataFrame, folds: int, number: int) -> DataFrame:
    return scores.select("doc_id", _held_out(folds, number), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, learnt from a few trusted documents and the unlabelled rest."""
    documents = table(spark, data_dir, "documents")
    return _decided(quality.score_quality(documents, quality.fit_quality(documents, table(spark, data_dir, "labels"))), 4, 2)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text decoded from them."""
    definition = bpe.load_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encode_texts(table(spark, data_dir, "documents"), definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts and places by kind, and those that are no widely copied examples as kind ``live``."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"))
    shown = lambda s: F.concat_ws(":", s["name"], s["start"], s["stop"])
    live = F.transform("live", lambda s: F.struct(s["start"].alias("start"), F.lit(len(secrets.PATTERNS)).alias("kind"), s["stop"].alias("stop"), F.lit("live").alias("name")))
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["name"].alias("name")))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{name}") for i, name in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform("spans", shown), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform(F.array_sort(F.concat(plain, live)), shown), ",").alias("spans"), F.size("live").cast("long").alias("n_live"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under word statistics of the corpus, without and with the two words before."""
    documents = table(spark, data_dir, "documents")
    model = lm.build_model(documents.where(fold("doc_id", 7) != 2))
    return lm.score_texts(documents, model).select(
        "doc_id", _held_out(7, 2), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, whatever groups of people it mentions."""
    documents = table(spark, data_dir, "documents")
    return _decided(toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, table(spark, data_dir, "labels"))), 3, 1)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how alike it is to an edited copy and to the next document."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document announces."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.simhash_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archive back: size, digest and kind of each page's record."""
    folder = warc.write_archive(table(spark, data_dir, "pages"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*)>$", 1).try_cast("long")
    full = warc.read_archive(spark, folder).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = warc.read_archive(spark, folder, payloads=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_bytes").cast("long"), F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
    return full.union(again)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words lie in such passages."""
    found = decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid of each embedding, with exact distances and their sums."""
    found = centroids.fit_centroids(table(spark, data_dir, "embeddings"), CENTROIDS, ROUNDS)
    nearest = found.assign()
    inertia = {r["cluster"]: int(r["total"]) for r in nearest.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, found.centroids[c])).encode()).hexdigest()) for c, total in inertia.items()]
    return nearest.join(F.broadcast(spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of each embedding, one row each.

    ``deviation`` is null where it does not fit a 64-bit number.
    """
    rows, fit, error = whitening.whiten_vectors(table(spark, data_dir, "embeddings"), COMPONENTS)
    shares = [] if fit is None else [float(v) for v in fit.values / fit.total]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of documents that are equal but for white space."""
    return exact.exact_duplicates(spark, table_path(data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
