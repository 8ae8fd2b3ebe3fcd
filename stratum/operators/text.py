"""Text operators: n-grams, term counts and TF-IDF on long (doc, term) tables, sound
counts, token id sequences, subword encoding, pooled word vectors and text classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir


def ngrams(tokens: Column, n_max: int) -> Column:
    """All 1..n_max-grams of consecutive tokens, joined by one space.

    ``tokens`` should be a plain column reference: the expression is used once
    per position, so a computed token expression would be recomputed for each.
    """
    def gram_at(n: int):
        # A one-argument lambda: transform() would pass the element index to a
        # second parameter.
        return lambda i: F.array_join(F.slice(tokens, i + 1, n), " ")

    grams = [tokens]
    for n in range(2, n_max + 1):
        idx = F.sequence(F.lit(0), F.size(tokens) - n)
        grams.append(F.when(F.size(tokens) >= n, F.transform(idx, gram_at(n)))
                     .otherwise(F.array().cast("array<string>")))
    return F.flatten(F.array(*grams)) if len(grams) > 1 else tokens


def term_counts(docs: DataFrame, keys: Sequence[str], terms: Column) -> DataFrame:
    """(keys..., term, count) with one row per document and distinct term."""
    return (docs.select(*keys, F.explode(terms).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count")))


def tfidf(counts: DataFrame, doc_keys: Sequence[str], corpus_keys: Sequence[str] = (),
          n_docs: DataFrame | None = None, max_df: float | None = None,
          vocabulary: DataFrame | None = None) -> DataFrame:
    """Unit-length TF-IDF: count x (ln((1+N)/(1+df)) + 1), divided by the document's norm.

    ``counts`` is (doc_keys..., term, count) where doc_keys include the corpus
    keys. ``n_docs`` gives N per corpus (columns corpus_keys..., N); by default
    it is the number of documents with at least one term. Terms in more than
    ``max_df`` x N documents are dropped; ``vocabulary`` (corpus_keys...,
    term) restricts the terms kept. Document frequencies are one aggregate
    joined back on (corpus, term), so no document-by-document pairs arise.
    """
    ck = list(corpus_keys)
    if n_docs is None:
        docs = counts.select(*doc_keys).distinct()
        n_docs = docs.groupBy(*ck).agg(F.count(F.lit(1)).alias("N")) if ck else \
            docs.agg(F.count(F.lit(1)).alias("N"))
    df_ = counts.groupBy(*ck, "term").agg(F.count(F.lit(1)).alias("df"))
    if ck:
        stats = df_.join(F.broadcast(n_docs), ck)
    else:
        n = n_docs.first()["N"]
        stats = df_.withColumn("N", F.lit(n))
    if max_df is not None:
        stats = stats.where(F.col("df") <= F.lit(max_df) * F.col("N"))
    if vocabulary is not None:
        stats = stats.join(vocabulary, [*ck, "term"], "left_semi")
    stats = stats.withColumn(
        "idf", F.log((1 + F.col("N")) / (1 + F.col("df"))) + 1).select(*ck, "term", "idf")
    w = counts.join(stats, [*ck, "term"]).withColumn("raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*doc_keys)))
    return w.select(*doc_keys, "term", (F.col("raw") / norm).alias("weight")).where(
        F.col("weight") > 0)


#: Numbers that words share when their vectors are learned, since the learner keeps its whole vocabulary in one place.
WORD_NUMBERS = 1 << 16


def word_numbers(tokens: str | Column, numbers: int = WORD_NUMBERS) -> Column:
    """Every token as the hash of its word, one of ``numbers``: texts of any vocabulary keep all their words.

    Words that share a number also share what is learned for it.
    """
    return F.transform(tokens, lambda word: F.pmod(F.xxhash64(word), F.lit(numbers)).cast("string"))


def difficult_sounds(text: str | Column) -> dict[str, Column]:
    """With spaces removed and lower-cased: runs of 3+ vowels, runs of 3+ consonants,
    occurrences of ``th``, and their sum."""
    t = F.lower(F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"\s+", ""))
    vowels = F.regexp_count(t, F.lit("[aeiouy]{3,}"))
    consonants = F.regexp_count(t, F.lit("[b-df-hj-np-tv-xz]{3,}"))
    th = F.regexp_count(t, F.lit("th"))
    return {"vowel_runs": vowels, "consonant_runs": consonants, "th_count": th,
            "difficult_sounds": vowels + consonants + th}


def frequency_ranks(docs: DataFrame, tokens: str) -> DataFrame:
    """Every distinct token with its ``token_id``: 1 for the most frequent, ties by token.

    Counts are sorted into ranges by many tasks; each range numbers its own
    tokens and adds the size of the ranges before it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.desc("_n"), F.asc("token")]
    counts = docs.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_held"))
    before = sizes.select("_range", (F.sum("_held").over(Window.orderBy("_range")) - F.col("_held")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(before, "_range").select("token", (F.col("_before") + place).alias("token_id"))


def token_sequences(docs: DataFrame, id_col: str, tokens: str, max_len: int | None = None,
                    vocab_size: int | None = None) -> DataFrame:
    """Tokens as frequency-ranked ids (1 = most frequent, ties by token), in their order.

    All tokens are kept unless ``vocab_size`` asks for the most frequent only. With ``max_len``
    sequences are cut to that length and zero-padded at the end.
    """
    vocab = frequency_ranks(docs, tokens)
    if vocab_size is not None:
        vocab = vocab.where(F.col("token_id") <= vocab_size)
    pos = docs.select(id_col, F.posexplode(tokens).alias("_pos", "token"))
    ids = (pos.join(vocab, "token")
           .groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("_pos", "token_id"))).alias("_s")))
    seq = F.coalesce(F.transform("_s", lambda s: s["token_id"].cast("int")), F.array().cast("array<int>"))
    if max_len is not None:
        seq = F.slice(seq, 1, max_len)
        seq = F.concat(seq, F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(max_len) - F.size(seq))))
    return docs.select(id_col).join(ids, id_col, "left").select(id_col, seq.alias("sequence"))


def pooled_text_vectors(docs: DataFrame, tokens: str, dim: int = 16, seed: int = 42,
                        out: str = "text_vec"):
    """Mean of learned word vectors per text (Word2Vec averages its words' vectors).

    Returns (rows with ``out``, fitted model) so the same vectors can be
    applied to held-out texts.
    """
    from pyspark.ml.feature import Word2Vec

    model = Word2Vec(vectorSize=dim, minCount=1, seed=seed, inputCol=tokens, outputCol=out).fit(docs)
    return model.transform(docs), model


def classify_text(train: DataFrame, test: DataFrame, text: str, label: str,
                  model: str = "nb", features: str = "counts", num_features: int = 1 << 18):
    """Term counts (or TF-IDF) into naive Bayes, logistic regression or a hinge-loss SVM.

    Returns the scored test rows (``prediction``) and the fitted pipeline.
    Terms are hashed into ``num_features`` columns, so no vocabulary has to be
    collected before the fit.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer

    stages = [StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip"),
              RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"[\p{L}\p{N}_]{2,}",
                             gaps=False, toLowercase=True),
              HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)]
    feat = "_tf"
    if features == "tfidf":
        stages.append(IDF(inputCol="_tf", outputCol="_tfidf"))
        feat = "_tfidf"
    if model == "nb":
        clf = NaiveBayes(featuresCol=feat, labelCol="_label", smoothing=1.0)
    elif model == "logistic":
        clf = LogisticRegression(featuresCol=feat, labelCol="_label", maxIter=50, regParam=0.01)
    elif model == "svm":
        clf = OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), featuresCol=feat,
                        labelCol="_label")
    else:
        raise ValueError(f"unknown model {model!r}")
    fitted = Pipeline(stages=[*stages, clf]).fit(train)
    return fitted.transform(test), fitted
