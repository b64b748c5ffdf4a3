"""Article-catalog operators: category vocabulary, content features and duplicates.

The catalog may list an article more than once (exact copies or re-crawls
with an edited title); every catalog row counts, and joins multiply rows
the way a relational left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.sources import schemas


#: Catalog rows of repeated ids that are joined by a broadcast.
MAX_REPEATS = 1_000_000


class CategoryIndex:
    """A fitted category vocabulary: category -> index by falling catalog frequency.

    Non-null categories are numbered from 0 by catalog row count descending,
    ties in binary text order; a null or unseen category gets the number of
    known categories. Case and spaces are significant.
    """

    # Vocabularies up to this size are applied as a literal map expression.
    MAX_LITERAL = 1000

    def __init__(self, vocabulary: DataFrame, num_known: int, mapping: dict | None = None):
        self.vocabulary = vocabulary  # category, rows, category_idx
        self.num_known = num_known  # index of null and unseen categories
        self.mapping = mapping  # category -> index, when small enough to inline

    @classmethod
    def fit(cls, news: DataFrame) -> "CategoryIndex":
        counts = news.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
        known = counts.where(F.col("category").isNotNull())
        # The vocabulary holds one row per distinct category, so this global
        # ordering runs over a handful of rows, not over the catalog.
        order = Window.orderBy(F.desc("rows"), F.col("category").cast("binary"))
        indexed = known.withColumn("category_idx", (F.row_number().over(order) - 1).cast("double"))
        return cls._from_indexed(indexed, counts.where(F.col("category").isNull()))

    @classmethod
    def _from_indexed(cls, indexed: DataFrame, null_counts: DataFrame | None) -> "CategoryIndex":
        # Read back at most MAX_LITERAL + 1 rows: a small vocabulary becomes a
        # literal map (so joins with the content table see its true, small
        # size); a larger one stays a DataFrame and is joined.
        head = indexed.select("category", "category_idx").limit(cls.MAX_LITERAL + 1).collect()
        if len(head) <= cls.MAX_LITERAL:
            mapping = {r["category"]: r["category_idx"] for r in head}
            num_known = len(mapping)
        else:
            mapping = None
            num_known = indexed.count()
        vocab = indexed
        if null_counts is not None:
            vocab = indexed.unionByName(null_counts.withColumn("category_idx", F.lit(float(num_known))))
        return cls(vocab, num_known, mapping)

    def transform(self, df: DataFrame, input_col: str = "category", output_col: str = "category_idx") -> DataFrame:
        unknown = F.lit(float(self.num_known))
        if self.mapping is not None:
            if not self.mapping:
                return df.withColumn(output_col, unknown)
            pairs = [x for k, v in sorted(self.mapping.items()) for x in (F.lit(k), F.lit(float(v)))]
            idx = F.try_element_at(F.create_map(*pairs), F.col(input_col))
            return df.withColumn(output_col, F.coalesce(idx, unknown))
        known = self.vocabulary.where(F.col("category").isNotNull()).select(
            F.col("category").alias("_vocab_category"), F.col("category_idx").alias("_vocab_idx")
        )
        joined = df.join(known, df[input_col] == known["_vocab_category"], "left")
        out = joined.withColumn(output_col, F.coalesce(F.col("_vocab_idx"), unknown))
        return out.drop("_vocab_category", "_vocab_idx")

    def save(self, path: str) -> None:
        self.vocabulary.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        schema = schemas.struct(("category", schemas.S), ("rows", schemas.L), ("category_idx", schemas.D))
        vocabulary = spark.read.schema(schema).parquet(path)
        index = cls._from_indexed(vocabulary.where(F.col("category").isNotNull()), None)
        return cls(vocabulary, index.num_known, index.mapping)


def index_categories(news: DataFrame) -> tuple[DataFrame, CategoryIndex]:
    """Catalog rows with ``category_idx``, and the fitted index to keep for later scoring."""
    index = CategoryIndex.fit(news)
    return index.transform(news), index


def category_index(news: DataFrame) -> DataFrame:
    """The fitted vocabulary: category, rows, category_idx (null category included)."""
    return CategoryIndex.fit(news).vocabulary


def text_lengths(news: DataFrame) -> DataFrame:
    """Adds title_len and abstract_len in characters (code points); null text stays null."""
    return news.withColumn("title_len", F.length("title").cast("int")).withColumn(
        "abstract_len", F.length("abstract").cast("int")
    )


def content_features(news: DataFrame, index: CategoryIndex | None = None) -> DataFrame:
    """Per catalog row: news_id, category_idx, title_len, abstract_len."""
    index = index or CategoryIndex.fit(news)
    rows = text_lengths(news.select("news_id", "category", "title", "abstract"))
    return index.transform(rows).select("news_id", "category_idx", "title_len", "abstract_len")


def join_content(features: DataFrame, content: DataFrame) -> DataFrame:
    """Left equi-join on news_id; duplicate catalog ids multiply rows.

    No hint: Spark broadcasts the content side only when its measured size is
    under the broadcast threshold, and otherwise uses a sort-merge join whose
    skewed partitions (trending articles) AQE splits.
    """
    return features.join(content, "news_id", "left")


def repeat_by_catalog(features: DataFrame, news: DataFrame) -> DataFrame:
    """The rows that ``join_content`` gives, without content: one for each catalog row of the article, or one if there is none.

    Only ids that the catalog lists more than once matter. Up to ``MAX_REPEATS`` of their
    rows are sent to all executors, so that the features are not shuffled.
    """
    counts = news.groupBy("news_id").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    repeats = counts.agg(F.sum("rows")).first()[0]
    if not repeats:
        return features
    copies = counts.select("news_id", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("_copy"))
    return features.join(F.broadcast(copies) if repeats <= MAX_REPEATS else copies, "news_id", "left").drop("_copy")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Unknown article: category_idx -1.0 and lengths 0; missing hour 0.0. Clicks and ctr stay null."""
    return df.fillna({"category_idx": -1.0, "title_len": 0, "abstract_len": 0, "avg_hour": 0.0})


def catalog_conflicts(news: DataFrame) -> DataFrame:
    """Article ids with two or more catalog rows: copies and distinct versions over all columns."""
    cols = list(schemas.NEWS_COLUMNS)
    versions = news.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("news_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("copies") >= 2)


def category_share_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Categories whose share of the rows differs between two catalog snapshots.

    Null is a category of its own. Shares are compared as exact fractions.
    """
    both = earlier.select("category", F.lit(1).alias("before"), F.lit(0).alias("after")).unionAll(
        later.select("category", F.lit(0), F.lit(1))
    )
    counts = both.groupBy("category").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    total = {side: F.greatest(table.agg(F.count("*")).scalar(), F.lit(1)) for side, table in (("before", earlier), ("after", later))}
    exact = {side: F.col(f"rows_{side}").cast("decimal(19,0)") for side in total}
    moved = exact["before"] * total["after"].cast("decimal(19,0)") != exact["after"] * total["before"].cast("decimal(19,0)")
    shares = [(F.col(f"rows_{side}") / total[side]).alias(f"share_{side}") for side in total]
    return counts.where(moved).select("category", "rows_before", "rows_after", *shares)
