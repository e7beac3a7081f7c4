"""A label-agnostic text classifier built from MLlib stages.

The fitted model is a ``PipelineModel`` of JVM transformers only: null text
becomes empty, a regex tokenizer gives lower-case word tokens, bigrams are
added, terms seen in at least two training texts become a count vector, a head predicts a
label index and ``IndexToString`` turns it back into the label. It carries no
label indexer, so it scores unlabelled frames, batch or streaming, and saves
and loads as one directory.

Heads:
- ``logistic`` (default): multinomial logistic regression on TF-IDF features.
- ``naive_bayes``: multinomial naive Bayes on the same features; one aggregation pass.
- ``perceptron``: a multilayer perceptron on averaged Word2Vec vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    Word2Vec,
)
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.text import TOKEN_PATTERN
from tidewire.operators.ordering import at_most

TOKENS = "_tokens"
# The vocabulary has no limit of its own; the number of rows that a fit may use bounds it.
_ALL_TERMS = (1 << 31) - 1
MAX_FIT_ROWS = 1_000_000
INTERMEDIATES = ["_text", "_tokens", "_bigrams", "_terms", "_tf", "_features", "_raw", "_probability",
                 "_pred_index", "_label_index"]


def feature_stages(text_col: str, head: str, vector_size: int) -> list:
    stages: list = [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol=TOKENS, pattern=TOKEN_PATTERN,
                       gaps=False, toLowercase=True, minTokenLength=1),
    ]
    if head == "perceptron":
        stages.append(Word2Vec(inputCol=TOKENS, outputCol="_features", vectorSize=vector_size, minCount=1,
                               seed=7, maxIter=3))
        return stages
    stages += [
        NGram(n=2, inputCol=TOKENS, outputCol="_bigrams"),
        SQLTransformer(statement=f"SELECT *, concat({TOKENS}, _bigrams) AS _terms FROM __THIS__"),
        CountVectorizer(inputCol="_terms", outputCol="_tf", vocabSize=_ALL_TERMS, minDF=2.0),
    ]
    stages.append(IDF(inputCol="_tf", outputCol="_features", minDocFreq=2))
    return stages


def _head(head: str, n_labels: int, vector_size: int):
    common = dict(featuresCol="_features", labelCol="_label_index", predictionCol="_pred_index",
                  probabilityCol="_probability", rawPredictionCol="_raw")
    if head == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    if head == "logistic":
        return LogisticRegression(maxIter=15, regParam=0.001, elasticNetParam=0.0, family="multinomial", **common)
    if head == "perceptron":
        return MultilayerPerceptronClassifier(layers=[vector_size, 64, n_labels], maxIter=200, seed=7,
                                              stepSize=0.03, **common)
    raise ValueError(f"unknown head {head!r}")


def fit_text_classifier(train: DataFrame, text_col: str = "text", label_col: str = "label",
                        prediction_col: str = "prediction", head: str = "logistic",
                        vector_size: int = 64, max_rows: int = MAX_FIT_ROWS) -> PipelineModel:
    """Fit on labelled rows (null labels are skipped); labels are indexed in code-point order.

    About ``max_rows`` rows are used at most, chosen by a hash of text and label.
    """
    labelled = at_most(train.filter(F.col(label_col).isNotNull()), max_rows, [text_col, label_col])
    indexer = StringIndexer(inputCol=label_col, outputCol="_label_index", stringOrderType="alphabetAsc").fit(labelled)
    stages = feature_stages(text_col, head, vector_size)
    reading, learning = stages[:2], stages[2:]
    # The rows are a bounded number, but may come from one file or from very many. Each pass of the
    # fit runs one task per partition, so they are dealt out to as many as the cluster has cores.
    dealt = labelled.select(text_col, label_col).repartition(train.sparkSession.sparkContext.defaultParallelism)
    # Everything that is learned reads the same tokens, so texts are tokenized once.
    tokens = PipelineModel(stages=reading).transform(indexer.transform(dealt)).select(TOKENS, "_label_index").persist()
    try:
        features = Pipeline(stages=learning).fit(tokens)
        prepared = features.transform(tokens).select("_features", "_label_index").persist()
        try:
            classifier = _head(head, len(indexer.labels), vector_size).fit(prepared)
        finally:
            prepared.unpersist()
    finally:
        tokens.unpersist()
    to_label = IndexToString(inputCol="_pred_index", outputCol=prediction_col, labels=list(indexer.labels))
    return PipelineModel(stages=[*reading, *features.stages, classifier, to_label])


def score(model: PipelineModel, df: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Apply a fitted classifier and drop its intermediate columns."""
    out = model.transform(df)
    drop = [c for c in INTERMEDIATES if c in out.columns and not (keep_tokens and c == TOKENS)]
    return out.drop(*drop)


def score_with(df: DataFrame, make_predict_fn, text_col: str = "text", out_col: str = "prediction",
               batch_size: int = 256) -> DataFrame:
    """Score with a caller's own model, loaded once per Python worker and fed Arrow batches.

    ``make_predict_fn`` returns a function from a NumPy array of texts to a
    NumPy array of labels, as ``pyspark.ml.functions.predict_batch_udf``
    expects; null texts are scored as empty strings.
    """
    predict = predict_batch_udf(make_predict_fn, return_type=T.StringType(), batch_size=batch_size)
    return df.withColumn(out_col, predict(F.coalesce(F.col(text_col), F.lit(""))))


def save_and_reload(model: PipelineModel, path: str, session: SparkSession | None = None) -> PipelineModel:
    """Save a fitted model to ``path`` (a new folder) and load it back, optionally into another session."""
    model.write().save(path)
    reader = PipelineModel.read()
    return (reader.session(session) if session is not None else reader).load(path)


def labels_of(model: PipelineModel) -> list[str]:
    """The labels a fitted classifier can predict."""
    return list(model.stages[-1].getLabels())
