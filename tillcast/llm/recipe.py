"""Default settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.mixing import plan_mix
from tillcast.llm.packing import split_into_pieces
from tillcast.llm.tokens import Vocabulary, tokenize
from tillcast.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
ABUSE_WORDS = "ads adult bet bets betting casino escort gambling pills poker porn spam warez xxx".split()


def build_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 5, 2 and 1, a 150% word budget and at most two epochs."""
    return plan_mix(documents, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with an ``ids_crc32`` checksum."""
    vocabulary = Vocabulary("word_bpe_49k.json", end_id=0, by_words=True)
    return split_into_pieces(tokenize(documents, vocabulary)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def load_archive_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary used for token files, which allows lossless decoding of the text."""
    return Vocabulary("byte_bpe_50k.json", end_id=2, by_words=True)
