"""Hand labels for the skill tagger: reading, validation, vocabulary, encodings,
augmentation, the training corpus, folds and quality metrics.

All set arithmetic is done in long (key, label) form with joins and
distinct aggregates, so no key's labels are ever gathered beyond one
label set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.columns import col_or
from staffwise.operators.merge import sequence_numbers

NO_TASK = "no_task"
NULL_TEXT = "null_text"
DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
DEFAULT_VARIANTS = 5
REPLACE_PERCENT = 30
# Bumped whenever augmentation output changes, so saved sets of older code are not reused.
AUGMENT_REVISION = 2
_FOLD_BUCKETS = 64
_CONTEXT_BUCKETS = 16


def split_labels(raw: str | F.Column) -> F.Column:
    """Pipe-separated labels to a list: empty pieces dropped, others kept exactly; null gives []."""
    pieces = F.split(col_or(raw), r"\|")
    return F.coalesce(F.filter(pieces, lambda p: p != ""), F.array().cast("array<string>"))


def join_labels(labels: str | F.Column) -> F.Column:
    return F.array_join(col_or(labels), "|")


def read_hand_labels(task_labels: DataFrame) -> DataFrame:
    return task_labels.select("task_key", split_labels("skills").alias("labels"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df


def missing_label_keys(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Distinct label keys with no stored task, or whose task has no text."""
    keys = labels.select("task_key").distinct()
    t = tasks.select(F.col("task_key").alias("_k"), F.col("text").isNotNull().alias("_has_text"))
    found = t.groupBy("_k").agg(F.max("_has_text").alias("_has_text"))
    return (
        keys.join(found, keys["task_key"] == found["_k"], "left")
        .select(
            "task_key",
            F.when(F.col("_k").isNull(), F.lit(NO_TASK)).when(~F.col("_has_text"), F.lit(NULL_TEXT)).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def labelled_task_texts(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each hand-label row with the text of its task (keys without a task with text are left out)."""
    t = tasks.where(F.col("text").isNotNull()).select("task_key", "text")
    return labels.join(t, "task_key", "inner").select("task_key", "text", "labels")


def label_vocabulary(labels: DataFrame) -> DataFrame:
    """Distinct labels with their 0-based position in sorted order, row and key counts."""
    per_row = labels.select("task_key", F.explode(F.array_distinct("labels")).alias("label"))
    counts = per_row.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("task_key").alias("task_keys")
    )
    return sequence_numbers(counts, "label", "_seq").select(
        "label", (F.col("_seq") - 1).cast("int").alias("position"), "rows", "task_keys"
    )


def vocabulary_array(vocabulary: DataFrame) -> DataFrame:
    """One row holding the sorted label vocabulary (bounded by the number of labels)."""
    return vocabulary.agg(F.array_sort(F.collect_list("label")).alias("vocabulary"))


def multi_hot(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """0/1 vector over the vocabulary, in position order, per example row."""
    vocab = vocabulary_array(vocabulary)
    return examples.join(F.broadcast(vocab), how="inner").withColumn(
        "vector", F.transform("vocabulary", lambda v: F.when(F.array_contains("labels", v), 1).otherwise(0))
    ).drop("vocabulary")


def decode_multi_hot(vector: str | F.Column, vocabulary: str | F.Column) -> F.Column:
    """Labels whose entry is 1, in vocabulary order."""
    return F.filter(
        F.transform(col_or(vocabulary), lambda v, i: F.when(col_or(vector)[i] == 1, v)), lambda v: v.isNotNull()
    )


# ---------------------------------------------------------------- augmentation


def augment(labelled: DataFrame, variants: int = DEFAULT_VARIANTS, seed: int = DEFAULT_SEED,
            replace_percent: int = REPLACE_PERCENT) -> DataFrame:
    """Reworded variants of every labelled text by in-context word substitution.

    Words are the text's pieces between single spaces.  An inner word is
    chosen for replacement by a seeded hash; its replacement is another word
    seen somewhere in the labelled corpus between the same left and right
    neighbours, picked by the same hash.  Word count never changes, and a
    word without such an alternative stays.
    """
    def row_id(df: DataFrame) -> DataFrame:
        return df.withColumn("_rid", F.xxhash64("task_key", "text", join_labels("labels")))

    # Equal rows get equal variants, so the work is done once per distinct row.
    rows = row_id(labelled.select("task_key", "text", "labels").distinct())
    words = rows.select("_rid", F.posexplode(F.split("text", " ")).alias("pos", "word"))
    w = Window.partitionBy("_rid").orderBy("pos")
    ctx = words.select(
        "_rid", "pos", "word", F.lag("word").over(w).alias("l"), F.lead("word").over(w).alias("r")
    ).where(F.col("l").isNotNull() & F.col("r").isNotNull() & (F.col("word") != ""))

    # Number the distinct words of each (left, right) context 0..n-1.  Words
    # are spread over hash buckets numbered separately, plus the sizes of
    # earlier buckets, so a very common context is numbered by many tasks.
    triples = ctx.select("l", "word", "r").distinct().withColumn(
        "_b", F.pmod(F.xxhash64("word"), F.lit(_CONTEXT_BUCKETS))
    )
    triples = triples.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("l", "r", "_b").orderBy("word"))
    )
    sizes = triples.groupBy("l", "r", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    sizes = sizes.select(
        "l", "r", "_b",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy("l", "r").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_bn").over(Window.partitionBy("l", "r")).alias("_n"),
    )
    ranked = triples.join(sizes, ["l", "r", "_b"], "inner").select(
        "l", "word", "r", (F.col("_off") + F.col("_rn") - 1).alias("_idx"), "_n"
    )

    variants_df = labelled.sparkSession.range(variants).select(F.col("id").cast("int").alias("j"))
    choice = ctx.join(F.broadcast(variants_df), how="inner")
    choice = choice.join(ranked, ["l", "word", "r"], "inner").where(
        (F.pmod(F.xxhash64(F.lit(seed), "_rid", "j", "pos"), F.lit(100)) < replace_percent) & (F.col("_n") >= 2)
    )
    pick = F.pmod(F.xxhash64(F.lit(seed + 1), "_rid", "j", "pos"), F.col("_n") - 1)
    choice = choice.withColumn("_target", F.when(pick < F.col("_idx"), pick).otherwise(pick + 1))
    replacements = choice.join(
        ranked.select("l", "r", F.col("_idx").alias("_target"), F.col("word").alias("_new")),
        ["l", "r", "_target"],
        "inner",
    ).select("_rid", "j", "pos", "_new")

    all_words = words.join(F.broadcast(variants_df), how="inner")
    rebuilt = (
        all_words.join(replacements, ["_rid", "j", "pos"], "left")
        .select("_rid", "j", "pos", F.coalesce("_new", "word").alias("word"))
        .groupBy("_rid", "j")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_w"))
        .select("_rid", "j", F.array_join(F.transform("_w", lambda x: x["word"]), " ").alias("_text"))
    )
    base = row_id(labelled).join(F.broadcast(variants_df), how="inner")
    return base.join(rebuilt, ["_rid", "j"], "left").select(
        F.concat(F.col("task_key"), F.lit("_aug"), F.col("j").cast("string")).alias("task_key"),
        F.col("task_key").alias("source_key"),
        "labels",
        F.coalesce("_text", "text").alias("text"),
    )


def training_corpus(labelled: DataFrame, augmented: DataFrame) -> DataFrame:
    """Labelled rows (augmented false) and their variants (augmented true); nulls made empty."""
    originals = labelled.select("task_key", "text", "labels", F.lit(False).alias("augmented"))
    variants = augmented.select("task_key", "text", "labels", F.lit(True).alias("augmented"))
    return originals.unionByName(variants).select(
        "task_key",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        "augmented",
    )


# ---------------------------------------------------------------- folds


def key_labels(labelled: DataFrame) -> DataFrame:
    """Distinct (task_key, label) pairs: the union of a key's labels, in long form."""
    return labelled.select("task_key", F.explode("labels").alias("label")).distinct()


def stratified_folds(labelled: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold per distinct key, balanced within each stratum (the key's rarest label).

    Keys of a stratum are ordered by a seeded hash and dealt round-robin.
    The position inside a stratum is computed per hash bucket plus the sizes
    of earlier buckets, so a large stratum is numbered by many tasks.
    """
    keys = labelled.select("task_key").distinct()
    pairs = key_labels(labelled)
    popularity = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("_keys"))
    strata = (
        pairs.join(popularity, "label", "inner")
        .groupBy("task_key")
        .agg(F.min(F.struct("_keys", "label")).alias("_m"))
        .select("task_key", F.col("_m.label").alias("stratum"))
    )
    keyed = keys.join(strata, "task_key", "left").withColumn("_h", F.xxhash64(F.lit(seed), "task_key"))
    keyed = keyed.withColumn("_b", F.pmod("_h", F.lit(_FOLD_BUCKETS)))
    keyed = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("stratum", "_b").orderBy("_h", "task_key"))
    )
    sizes = keyed.groupBy(F.col("stratum").alias("_s"), F.col("_b").alias("_sb")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_s", "_sb",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_s").orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        keyed.join(offsets, F.col("stratum").eqNullSafe(F.col("_s")) & (F.col("_b") == F.col("_sb")), "inner")
        .select(
            "task_key",
            "stratum",
            F.pmod(F.col("_off") + F.col("_rn") - 1, F.lit(folds)).cast("int").alias("fold"),
        )
    )


# ---------------------------------------------------------------- metrics


def multilabel_counts(truth: DataFrame, predicted: DataFrame, examples: DataFrame) -> DataFrame:
    """One row: examples, labels, tp, fp, fn and the four micro metrics.

    ``truth`` and ``predicted`` are distinct (task_key, label) pairs over the
    keys of ``examples``.
    """
    t = truth.withColumn("_t", F.lit(True))
    p = predicted.withColumn("_p", F.lit(True))
    both = t.join(p, ["task_key", "label"], "full_outer")
    counts = both.agg(
        F.count_if(F.col("_t").isNotNull() & F.col("_p").isNotNull()).alias("tp"),
        F.count_if(F.col("_t").isNull()).alias("fp"),
        F.count_if(F.col("_p").isNull()).alias("fn"),
        F.count_distinct("label").alias("labels"),
    )
    n = examples.agg(F.count(F.lit(1)).alias("examples"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.join(n, how="inner").select(
        "examples",
        "labels",
        "tp",
        "fp",
        "fn",
        F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0)).alias("recall"),
        F.coalesce(
            F.try_divide((fp + fn).cast("double"), (F.col("examples") * F.col("labels")).cast("double")), F.lit(0.0)
        ).alias("hamming_loss"),
        F.coalesce(F.try_divide(tp.cast("double"), (tp + fp + fn).cast("double")), F.lit(0.0)).alias("jaccard"),
    )


def tagging_quality(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored skill tags scored against the hand labels."""
    stored = tasks.select("task_key", "skills")
    examples = labels.select("task_key").distinct().join(stored.select("task_key").distinct(), "task_key", "left_semi")
    truth = key_labels(labels).join(examples, "task_key", "left_semi")
    predicted = (
        stored.join(examples, "task_key", "left_semi")
        .select("task_key", F.explode("skills").alias("s"))
        .select("task_key", F.col("s.skill").alias("label"))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    return multilabel_counts(truth, predicted, examples)


# Reference SQL (DuckDB) over views named like the tables.
_HAND_LABELS = """
hl AS (
  SELECT task_key,
         coalesce(list_filter(string_split(skills, '|'), lambda p: p <> ''), []) AS labels
  FROM task_labels
)"""

READ_HAND_LABELS_SQL = "WITH " + _HAND_LABELS + " SELECT task_key, labels FROM hl"

MISSING_LABEL_KEYS_SQL = """
SELECT k.task_key, CASE WHEN t.task_key IS NULL THEN 'no_task' ELSE 'null_text' END AS reason
FROM (SELECT DISTINCT task_key FROM task_labels) k
LEFT JOIN (SELECT task_key, bool_or(text IS NOT NULL) AS has_text FROM tasks GROUP BY ALL) t
  ON k.task_key = t.task_key
WHERE t.task_key IS NULL OR NOT t.has_text
"""

LABELLED_TASK_TEXTS_SQL = "WITH " + _HAND_LABELS + """
SELECT hl.task_key, t.text, hl.labels FROM hl JOIN tasks t ON hl.task_key = t.task_key WHERE t.text IS NOT NULL
"""

LABEL_VOCABULARY_SQL = "WITH " + _HAND_LABELS + """,
pr AS (SELECT task_key, unnest(list_distinct(labels)) AS label FROM hl)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS position,
       count(*) AS rows, count(DISTINCT task_key) AS task_keys
FROM pr GROUP BY label
"""

MULTI_HOT_LABELS_SQL = "WITH " + _HAND_LABELS + """,
voc AS (SELECT list_sort(list_distinct(flatten(list(labels)))) AS v FROM hl),
lt AS (SELECT hl.task_key, hl.labels FROM hl JOIN tasks t ON hl.task_key = t.task_key WHERE t.text IS NOT NULL)
SELECT lt.task_key, list_transform(voc.v, lambda x: CASE WHEN list_contains(lt.labels, x) THEN 1 ELSE 0 END) AS vector
FROM lt, voc
"""

TAGGING_QUALITY_METRICS_SQL = "WITH " + _HAND_LABELS + """,
ex AS (SELECT DISTINCT task_key FROM hl WHERE task_key IN (SELECT task_key FROM tasks)),
tr AS (SELECT DISTINCT task_key, unnest(labels) AS label FROM hl WHERE task_key IN (SELECT task_key FROM ex)),
pr AS (
  SELECT DISTINCT task_key, label FROM (
    SELECT task_key, unnest(skills).skill AS label FROM tasks WHERE task_key IN (SELECT task_key FROM ex))
  WHERE label IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE tr.task_key IS NOT NULL AND pr.task_key IS NOT NULL) AS tp,
         count(*) FILTER (WHERE tr.task_key IS NULL) AS fp,
         count(*) FILTER (WHERE pr.task_key IS NULL) AS fn,
         count(DISTINCT coalesce(tr.label, pr.label)) AS labels
  FROM tr FULL OUTER JOIN pr ON tr.task_key = pr.task_key AND tr.label = pr.label
)
SELECT (SELECT count(*) FROM ex) AS examples, labels, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN (SELECT count(*) FROM ex) * labels = 0 THEN 0.0
            ELSE (fp + fn) / ((SELECT count(*) FROM ex) * labels) END AS hamming_loss,
       CASE WHEN tp + fp + fn = 0 THEN 0.0 ELSE tp / (tp + fp + fn) END AS jaccard
FROM c
"""
