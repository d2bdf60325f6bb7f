"""Predict a product's category from its name."""

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import raw_text
from tillcast.functions.columns import record
from tillcast.models.base import TableModel
from tillcast.models.holdout import cutoff_date
from tillcast.scaling.lookup import lookup

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Appended to every name, so a name with only unseen tokens falls back to the most common category.
_FALLBACK_TOKEN = ""
_FALLBACK_TOKEN_WEIGHT = 1e-6


class CategoryModel(TableModel):
    """A weighted-vote classifier in which each token votes for the categories it appeared in.

    A vote's weight is the square of the token's share in that category, so a distinctive token such
    as "skillet" outweighs several generic ones, such as sizes and colours.
    """

    @classmethod
    def fit(cls, label_counts: DataFrame) -> Self:
        """Fit on ``n_rows`` per ``product_name`` and ``category``, weighting each distinct name equally."""
        name_share = F.col("n_rows") / F.sum("n_rows").over(
            Window.partitionBy("product_name")
        )
        # Adding 1 to the denominator down-weights tokens that appear in only a few names.
        token_share = F.col("names") / (
            F.sum("names").over(Window.partitionBy("word")) + 1
        )
        scale = F.when(
            F.col("word") == _FALLBACK_TOKEN, _FALLBACK_TOKEN_WEIGHT
        ).otherwise(1.0)
        return cls(
            label_counts.withColumn("share", name_share)
            .select(_explode_words().alias("word"), "category", "share")
            .groupBy("word", "category")
            .agg(F.sum("share").alias("names"))
            .select(
                "word",
                record(
                    category=F.col("category"), weight=scale * token_share**2
                ).alias("vote"),
            )
            .groupBy("word")
            .agg(F.sort_array(F.collect_list("vote")).alias("votes"))
        )

    def predict(self, product_names: DataFrame) -> DataFrame:
        """Return the ``predicted_category`` for each distinct ``product_name``."""
        tokens = product_names.select("product_name", _explode_words().alias("word"))
        top_vote = F.min(record(against=-F.col("weight"), category=F.col("category")))
        return (
            lookup(
                tokens, self.parameters, ["word"], spread_by="product_name", stored=True
            )
            .select("product_name", F.inline("votes"))
            .groupBy("product_name", "category")
            .agg(F.round(F.sum("weight"), 12).alias("weight"))
            .groupBy("product_name")
            .agg(top_vote["category"].alias("predicted_category"))
        )


def count_name_labels(raw: DataFrame, holdout_days: int) -> DataFrame:
    """Count raw rows by product name and category (null if missing), dropping rows without a name.

    ``n_early`` counts the training rows, dated at least ``holdout_days`` before the export's latest date.
    """
    label_columns = (
        raw_text.present(F.col(name)).alias(name)
        for name in ("product_name", "category")
    )
    parsed = raw.select(
        *label_columns, raw_text.day_first_date(F.col("order_date")).alias("order_date")
    )
    is_training = F.col("order_date") <= cutoff_date(parsed, holdout_days)
    return (
        parsed.dropna(subset="product_name")
        .groupBy("product_name", "category")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_training).alias("n_early"))
    )


def _explode_words() -> Column:
    tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(_WORD_PATTERN), 0)
    return F.explode(F.array_append(F.array_distinct(tokens), _FALLBACK_TOKEN))
