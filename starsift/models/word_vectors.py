"""Pretrain word vectors on unlabelled text to initialize the neural classifier's embeddings."""

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.models.network import EMBEDDING_SIZE
from starsift.models.sharing import choose_replica_count
from starsift.operators.sampling import DEFAULT_SEED
from starsift.operators.sequences import MAX_WORDS, WordIndex
from starsift.sources.scratch import materialize

PARTITIONS = 4

# Add partitions when the word count per partition exceeds this threshold.
_WORDS_PER_PARTITION = 1_000_000


def fit_word_vectors(
    df: DataFrame,
    id_col: str = "review_id",
    text_col: str = "processed_text",
    max_words: int = MAX_WORDS,
    size: int = EMBEDDING_SIZE,
    epochs: int = 1,
    num_partitions: int = PARTITIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit skip-gram vectors for the vocabulary and return ``word, word_id, occurrences, vector``.

    Spark ML keeps its vocabulary in one process, so it is trained on word ids, which keeps the
    vocabulary below ``max_words`` for any corpus size. Each of ``num_partitions`` tasks trains a
    replica of the vectors and needs about 25,000 words to learn anything useful. Above a million
    words per task, the number of tasks grows with the square root of the corpus size.
    """
    index = WordIndex.fit(df, text_col, max_words)
    total_words = index.words.agg(F.sum("occurrences")).first()[0]
    if not total_words:
        return index.words.withColumn("vector", F.lit(None).cast("array<float>"))

    num_partitions = choose_replica_count(
        total_words, num_partitions, _WORDS_PER_PARTITION
    )
    encoded = index.encode(df, id_col, text_col)
    sentences = materialize(
        encoded.select(id_col, F.col("word_ids").cast("array<string>"))
    )
    sentences = sentences.repartition(num_partitions, id_col).sortWithinPartitions(
        id_col
    )
    estimator = Word2Vec(
        inputCol="word_ids",
        vectorSize=size,
        minCount=1,
        maxIter=epochs,
        numPartitions=num_partitions,
        seed=seed,
    )
    vectors = (
        estimator.fit(sentences)
        .getVectors()
        .select(
            F.col("word").cast("int").alias("word_id"),
            vector_to_array("vector", "float32").alias("vector"),
        )
    )
    return index.words.join(vectors, "word_id").select(*index.words.columns, "vector")
