"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from wristflow.llm.embedding_duplicates import embedding_duplicate_groups
from wristflow.llm.graph_search import build_index, search
from wristflow.llm.identifiers import PII_TYPES
from wristflow.llm.importance import ResampleResult, fit_importance, resample
from wristflow.llm.lattice import score_documents
from wristflow.llm.near_duplicates import near_duplicate_groups
from wristflow.llm.packing import Tokenisation, pack_documents
from wristflow.llm.piece_fitting import fit_pieces
from wristflow.llm.pieces import load_vocabulary
from wristflow.llm.pii import detect_pii
from wristflow.llm.tables import read_documents, read_table, get_tokenizer_path
from wristflow.llm.toxicity import fit_toxicity, score_toxicity
from wristflow.llm.viterbi import encode_pieces
from wristflow.llm.word_counts import count_words
from wristflow.sources.workspace import MaterializedTable

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of five; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def resample_towards_labelled(docs: DataFrame, labels: DataFrame) -> ResampleResult:
    """Resample ``docs``, using those labelled as high quality as the target distribution."""
    target_ids = MaterializedTable(labels.filter("quality = 1").select("doc_id"))
    return resample(
        docs,
        fit_importance(docs.join(target_ids.lookup(), "doc_id", "left_semi"), docs),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, with a checksum of each chunk's ids."""
    tokenisation = Tokenisation(
        get_tokenizer_path(PACKING_TOKENIZER), END_ID, by_word=True
    )
    return pack_documents(docs, tokenisation).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the quality target and whether it is sampled."""
    labels = read_table(spark, data_dir, "labels")
    return resample_towards_labelled(read_documents(spark, data_dir), labels).decisions


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(read_documents(spark, data_dir), vocabulary, verify=True)
    return encoded.selectExpr(
        "doc_id", "size(piece_ids) AS n_pieces", "piece_ids", "round_trip"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the lattice and word models, holding out 20% from training."""
    docs = read_documents(spark, data_dir)
    counts = count_words(docs.filter(~_in_fold(1)))
    vocabulary = fit_pieces(load_vocabulary(get_tokenizer_path(PIECE_MODEL)), counts)
    return score_documents(docs, vocabulary, counts).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 20% of the labels held out."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_matches",
        "density",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_df = detect_pii(read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> NOT s.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and duplicate group at a cosine threshold of 0.95."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))
