"""Queries that run each corpus operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.llm.bpe import decode, encode
from ludomart.llm.columns import utf8_bytes
from ludomart.llm.embeddings import find_embedding_duplicates
from ludomart.llm.minhash import find_duplicate_clusters
from ludomart.llm.packing import tokenize_and_chunk, pack_chunks
from ludomart.llm.quality import resample
from ludomart.llm.repeats import remove_repeats
from ludomart.llm.search import embeddings_to_terms, search_top_k
from ludomart.llm.sharding import assign_shards
from ludomart.llm.token_counts import count_tokens
from ludomart.llm.toxicity import fit_toxicity
from ludomart.llm.vocabulary import load_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a weighted Jaccard similarity threshold of 0.8 over five-word shingles."""
    return find_duplicate_clusters(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a digest of what remains."""
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, load_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's matches and connected component within its label, at a cosine similarity of 0.93."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability for every toxicity category."""
    docs = read_table(spark, folder, "documents")
    return fit_toxicity(docs, read_table(spark, folder, "labels")).score(docs)


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight and whether quality resampling selects it."""
    return resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ).ranking


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), load_tokenizer(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    size = (F.length(utf8_bytes()).cast("long") + 1).alias("size")
    docs = read_table(spark, folder, "documents")
    metadata = docs.select(
        "doc_id", "lang", "source", size, F.crc32(utf8_bytes()).alias("text_crc32")
    )
    return assign_shards(metadata, ["lang", "source", "size"], num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other vectors for each vector whose id is a multiple of ``query_every``.

    Vectors are quantized to integers and ranked by inner product.
    """
    vectors = embeddings_to_terms(read_table(spark, folder, "embeddings"), scale=256)
    return search_top_k(
        vectors, vectors.filter(F.col("id") % query_every == 0), k
    ).withColumnRenamed("id", "vec_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with the multilingual tokenizer and return digests of the ids and bytes.

    ``n_chars`` is the character offset at which the last token ends.
    """
    tokenizer = load_tokenizer(MULTILINGUAL_RANKS_FILE)
    encoded = encode(
        read_table(spark, folder, "documents"), tokenizer, offsets=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        zero_if_null(F.array_max("ends")).cast("long").alias("n_chars"),
    )
    decoded_digest = F.sha2("bytes", 256).alias("decoded_sha256")
    return decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_digest, "n_chars"
    )
