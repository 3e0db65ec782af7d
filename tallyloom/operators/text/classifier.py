"""A linear text classifier built on MLlib."""

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyloom.functions import all_not_null
from tallyloom.functions.draws import uniform
from tallyloom.operators.learning.splits import filter_split, cached_training_set
from tallyloom.operators.learning.trees import BINARY_LABEL_METADATA, VECTOR_COL
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.text.terms import inverse_document_frequencies, tfidf
from tallyloom.runtime import materialize


def sparse_vector(index_col: str, value_col: str, size: int) -> Column:
    """Aggregate a document's rows, one per feature index, into an MLlib sparse vector.

    Spark SQL has no sparse vector constructor, but it can parse one from JSON, which keeps the work in the JVM.
    """
    entries = sort_array(collect_list(struct(index_col, value_col)))
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries[index_col].alias("indices"),
        entries[value_col].alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias(VECTOR_COL))),
        StructType().add(VECTOR_COL, VectorUDT()),
    )[VECTOR_COL]


def classify_texts(
    documents: DataFrame,
    id_col: str,
    terms: Column,
    is_positive: Column,
    reg_param: float = 1e-4,
    max_iter: int = 20,
    max_fitted_rows: int = 250_000,
) -> DataFrame:
    """Add the `margin` of a linear SVM on TF-IDF features. `documents` must be materialized and have a `split` column.

    The vocabulary and document frequencies come from all training rows, and every row is scored. The model is fitted
    on a random sample of up to about `max_fitted_rows` training rows, with one coefficient per term in that sample.
    """
    train_df = filter_split(documents, "train")
    n_train = train_df.count()
    is_sampled = uniform(id_col, purpose="fitted rows") * n_train < max_fitted_rows
    sampled_terms = (
        train_df.filter(is_sampled).select(explode(terms).alias("term")).distinct()
    )
    term_indices = with_row_number(sampled_terms, ["term"], "slot", start=0)
    vocabulary = materialize(
        inverse_document_frequencies(train_df, terms).join(term_indices, "term", "left")
    )
    n_features = vocabulary.filter(all_not_null("slot")).count()
    if not n_features:
        return documents.withColumn("margin", lit(0.0))
    weights = tfidf(documents, id_col, terms, vocabulary).filter(all_not_null("slot"))
    vectors = weights.groupBy(id_col).agg(
        sparse_vector("slot", "weight", n_features).alias(VECTOR_COL)
    )
    vectorized = materialize(documents.join(vectors, id_col, "left"))
    labelled = filter_split(vectorized, "train").filter(
        is_sampled & col(VECTOR_COL).isNotNull()
    )
    labelled = labelled.select(
        id_col,
        VECTOR_COL,
        is_positive.cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
    )
    with cached_training_set(
        labelled, [id_col], min(n_train, max_fitted_rows)
    ) as cached:
        # Standardization would scale rare terms up to match common ones and undo the TF-IDF weighting.
        model = LinearSVC(
            featuresCol=VECTOR_COL,
            regParam=reg_param,
            maxIter=max_iter,
            standardization=False,
        ).fit(cached)
    scored = model.transform(vectorized.filter(col(VECTOR_COL).isNotNull()))
    scored = scored.select(
        *documents.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )
    return scored.union(
        vectorized.filter(col(VECTOR_COL).isNull()).select(
            *documents.columns, lit(model.intercept)
        )
    )
