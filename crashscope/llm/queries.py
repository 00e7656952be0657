"""The corpus operators on stored tables, with their production settings.

Each function takes a session and the folder that holds ``<table>.parquet`` and returns one row per
document or page.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.llm.decontaminate import contaminated
from crashscope.llm.exact_dedup import exact_duplicates
from crashscope.llm.language import language_model, language_of
from crashscope.llm.line_dedup import unique_lines
from crashscope.llm.merkle import merkle_manifest
from crashscope.llm.mixing import mix, weighted_targets
from crashscope.llm.page_text import main_text
from crashscope.llm.pii import personal_data
from crashscope.llm.prefix_trie import conversation_trie
from crashscope.llm.quality import quality_model, quality_score
from crashscope.llm.secret_scan import secrets
from crashscope.llm.simhash import near_duplicates
from crashscope.llm.warc import read_pages, write_pages
from crashscope.operators import kept
from crashscope.session import fresh_dir

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_REPEATS = 3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure what was learned: about one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    docs = table(spark, source_dir, "documents")
    model = quality_model(docs, table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as a web archive, read it back, and tell what each page's record holds."""
    path = fresh_dir(spark, "archive")
    pages = table(spark, source_dir, "pages")
    write_pages(pages, path)
    read = kept(read_pages(spark, path).select(
        F.col("page_id").cast(pages.schema["page_id"].dataType), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast(pages.schema["page_id"].dataType)), "records")
    sizes = read.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("size")).distinct()
    return read.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def exact_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of equal texts, and which document of the group stays."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of each page."""
    return main_text(table(spark, source_dir, "pages"))


def near_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = near_duplicates(table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_targets(sizes: dict) -> dict:
    """Words wanted of each source: weights 5, 2 and 1 in turn by name, null last, sharing all words."""
    ordered = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, name in enumerate(ordered)}
    return weighted_targets(sizes, weights, SOURCE_REPEATS)


def weighted_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixed(table(spark, source_dir, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    only = F.col("sources")[0]
    return mix(docs, source_targets, repeats=SOURCE_REPEATS).select(
        "doc_id", "size", only["words"].alias("source_size"), only["target"].alias("target"), "taken")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contaminated(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def unique_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the lines that nearly repeat a line before it, in any document."""
    return unique_lines(table(spark, source_dir, "documents"))


def _digest(found: DataFrame, id_column: str, kinds: list[str], by_kind: bool) -> DataFrame:
    """Counts of the exact spans by kind, a checksum over them, and all spans as text."""
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans: Column) -> Column:
        kind = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
        order = (lambda s: [kind(s), s["start"]]) if by_kind else (lambda s: [s["start"], kind(s)])
        keyed = F.transform(spans, lambda s: F.struct(*[k.alias(n) for k, n in zip(order(s), "ab")], s["end"].alias("c"), (~s["exact"]).alias("d"), s["kind"].alias("kind"), s["start"].alias("start")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["c"])), ",")

    counts = [F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(id_column, *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card numbers and phone numbers in each document."""
    found = personal_data(table(spark, source_dir, "documents"))
    return _digest(found, "doc_id", ["email", "ip", "card", "phone"], by_kind=True)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    found = secrets(table(spark, source_dir, "documents"))
    return _digest(found, "doc_id", ["assign", "access", "hex"], by_kind=False)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash trees over the documents, and which documents still match them after a copy lost its capitals.

    The copy stands for a damaged one: in about a third of the documents, A-Z became lower-case.
    """
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    observed = {"text": F.when(damaged, lowered).otherwise(F.col("text"))}
    return merkle_manifest(table(spark, source_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], observed)


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from the two in three documents that aren't held out."""
    docs = table(spark, source_dir, "documents")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = docs.select("doc_id", unseen.alias("held_out"), language_of(F.col("text"), language_model(docs.where(~unseen))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The beginnings that conversations share, when each starts like the first conversation of its hundred.

    How many turns it takes from there, up to five, follows from a hash of its id.
    """
    turns = table(spark, source_dir, "conversations")
    head = lambda conv: F.crc32(conv.cast("string").cast("binary")) % 6
    return conversation_trie(turns, lambda conv: conv - conv % 100, head)
