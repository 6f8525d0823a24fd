"""Each operator of this package over a whole table: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventtally.llm import centroids, fingerprints, language_model, licenses, manifest, minhash, mixing, neighbours, packing, repeats, sharding, token_files, toxicity, vector_links
from eventtally.llm.tables import stored, word_count
from eventtally.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes in which sources weigh 5, 2 and 1 in turn, make one and a half
    times the corpus together, and repeat at most twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mixed_by_cycle(docs, F.col("size"), (5.0, 2.0, 1.0), share=1.5, most_repeats=2, keep_untaken=True)
    return mixed.where("copy_no <= 1").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24, its slot there, and its shard if one more were added."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    return sharding.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.jump_shard(F.col("doc_id"), 25).alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is replaced by the start of the next
    document, and how alike they look: a standing test of how well fingerprints tell edits from other texts."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = fingerprints.with_fingerprint(docs, "text", "print")
    paired = neighbours.with_next(known, "doc_id", ["text", "print"], "next")
    n_chars = F.char_length("text")
    tail = F.floor(n_chars / 4).cast("int")
    edited = paired.withColumns({
        "n_chars": n_chars.cast("long"),
        "edited": F.concat(F.substring(F.col("text"), F.lit(1), n_chars - tail), F.substring(F.col("next.text"), F.lit(1), tail)),
        "next_print": F.col("next.print"),
    }).drop("text", "next")
    both = fingerprints.with_fingerprint(edited, "edited", "edited_print")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids in document order, and report from the files where each document
    starts, how many ids it has and their checksum."""
    path = fresh_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens: where each piece of a document goes."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    small = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack(small, 4096, ("doc_id", "start"), rows=docs.count())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label whose cosine is at least 0.93."""
    return vector_links.linked_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document when every string of 400 bytes that occurs again is cut."""
    span_bytes = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.cut_repeats(_table(spark, folder, "documents"), length=400).select(
        "doc_id", (F.octet_length("kept") + span_bytes).cast("long").alias("n_bytes"), span_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        # A cut may part the bytes of a character; such bytes are replaced here, not in the checksum.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def _draw(parts: int):
    """A fixed number from 0 to ``parts - 1`` for each document, to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a word model learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    return language_model.score_texts(docs, train=_draw(5) != 1).withColumn("held_out", _draw(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels of two thirds of them."""
    docs, learn = _table(spark, folder, "documents").select("doc_id", "text"), _draw(3) != 1
    model = toxicity.fit_labelled(docs.where(learn), _table(spark, folder, "labels").where(learn))
    return toxicity.score_toxicity(docs, model, name="score").select(
        "doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


#: Changes A-Z only; Spark's own lower-casing also changes other letters.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree of all documents, by language, with a standing test of whether it notices tampering: the texts of
    a third of the documents are lower-cased, and each one's root is computed anew from the original siblings."""
    docs = _table(spark, folder, "documents")
    tampered = F.when(_draw(3) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaf, changed = (manifest.row_digest([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text]) for text in (F.col("text"), tampered))
    tree = manifest.hash_tree(docs, "lang", "doc_id", leaf, changed)
    folded = F.element_at("version", -1)
    return tree.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", manifest.siblings_digest(F.col("siblings")).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 8 centroids in ten rounds, in steps of 1/1024."""
    vectors = stored(centroids.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 1024), "vectors")
    start = centroids.drawn_centroids(vectors, 8, seed="3")
    assigned, final = centroids.cluster_vectors(vectors, start, rounds=10)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(final.tolist())], "cluster long, centroid string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a cluster.
    whole = inertia.join(digests, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(whole), "cluster").select(
        F.col("key").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia",
        F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, where its plain license phrases stand, and how complete its best notice is."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    known = [*licenses.PHRASES, *licenses.NOTICES]
    scanned = licenses.find_notices(docs, "text", known, licenses.word_weights(docs, "text", known))
    plain = [notice.label for notice in licenses.PHRASES]
    base = F.filter("notices", lambda n: n["label"].isin(plain))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"), F.array_max(base["start"]).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0)).alias("score"),
    )
