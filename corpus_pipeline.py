"""Pipeline that converts a table of raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output is
checkpointed as Parquet on shared storage, so losing an executor only recomputes tasks of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import recipe
from tillcast.llm.mixing import apply_mix
from tillcast.llm.packing import pack
from tillcast.llm.personal_data import find_personal_data, redact
from tillcast.llm.quality import apply_quality_rules
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.sources.tables import load, save_table
from tillcast.sources.workspace import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are short, repetitive or have too little text left."""
    return apply_quality_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and secrets by replacing them with placeholders."""
    return redact(docs, find_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their ``doc_id``."""
    return apply_mix(docs, recipe.build_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and return each chunk with its token IDs and position in a packed sequence."""
    return pack(recipe.build_training_chunks(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs
