"""Analyses over the classified treatment table: patients, quantiles, spelling repair and a text model.

Each job keeps its groups bounded whatever the register size:

- patient resolution links birth years within one name key, so a window
  partition holds one row per distinct birth year of a name, never rows;
- distinct patients per year are one distinct and one grouped count;
- age quartiles use Spark's quantile summaries, merged map-side;
- the fuzzy site repair compares each distinct unknown key with the fixed
  dictionary inside one projection (a literal array), with no join;
- the subtype model trains on distinct (text, label) pairs weighted by how
  often they occur, which equals training on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..sources.parquet import treatments
from .curate import curate_register
from .values import distinct_raw

# Quantile summaries: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A suggested site needs at most this many single-character edits.
MAX_SITE_EDITS = 2


def name_key(c: Column | str) -> Column:
    """The name with every character outside a-z removed (no lower-casing here)."""
    return F.regexp_replace(X.col_(c), "[^a-z]+", "")


def resolve_patients(curated: DataFrame) -> DataFrame:
    """Nodes (name_key, birth year) grouped into patients by chaining birth years one apart.

    A node starts a new patient when its year is more than one above the
    previous year of the same name key; each node's patient birth year is
    the year of the node that started its run.
    """
    nodes = curated.select(name_key("name").alias("name_key"), "approx_year_of_birth") \
        .filter((F.col("name_key") != "") & F.col("approx_year_of_birth").isNotNull()) \
        .groupBy("name_key", "approx_year_of_birth").agg(F.count(F.lit(1)).alias("n_rows"))
    by_year = Window.partitionBy("name_key").orderBy("approx_year_of_birth")
    prev = F.lag("approx_year_of_birth").over(by_year)
    starts = nodes.withColumn("_start", F.when(prev.isNull() | (F.col("approx_year_of_birth").cast("bigint") - prev > 1),
                                               F.col("approx_year_of_birth")))
    run = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("name_key", "approx_year_of_birth",
                         F.last("_start", ignorenulls=True).over(run).alias("patient_birth_year"),
                         F.col("n_rows").cast("bigint").alias("n_rows"))


def distinct_patients(curated: DataFrame) -> DataFrame:
    """Patients (distinct name and birth year) per year, counted exactly whatever the year's size."""
    patients = curated.filter(F.col("name").isNotNull() & F.col("approx_year_of_birth").isNotNull()) \
        .select(F.col("file_year").cast("int").alias("file_year"), "name", "approx_year_of_birth").distinct()
    return patients.groupBy("file_year").agg(F.count(F.lit(1)).cast("double").alias("n_patients_approx"))


def age_quartiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per site: the count of non-NULL ages and approximate quartiles (values present in the data)."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return curated.filter(F.col("age").isNotNull()).groupBy("site").agg(
        F.count("age").cast("bigint").alias("n_ages"), q.alias("_q")) \
        .select("site", "n_ages", *[F.col("_q")[i].cast("int").alias(n) for i, n in
                                    enumerate(("p25", "p50", "p75"))])


def nearest_key(key: Column, dictionary: dict[str, str] = R.SITES) -> Column:
    """struct(distance, key) of the dictionary key at least edit distance; ties to the least key."""
    keys = F.array(*[F.lit(k) for k in sorted(dictionary)])
    scored = F.transform(keys, lambda d: F.struct(F.levenshtein(key, d).alias("distance"), d.alias("key")))
    return F.array_min(scored)


def fuzzy_recode(keys: DataFrame, dictionary: dict[str, str] = R.SITES, max_edits: int = MAX_SITE_EDITS,
                 default: str = R.SITE_DEFAULT) -> DataFrame:
    """For each distinct unknown key: nearest dictionary key, distance and suggested label."""
    best = keys.select("key", nearest_key(F.col("key"), dictionary).alias("_b"))
    label = X.recode(F.col("_b.key"), dictionary, None)
    return best.select("key", F.col("_b.key").alias("nearest_key"),
                       F.col("_b.distance").cast("int").alias("distance"),
                       F.when(F.col("_b.distance") <= max_edits, label).otherwise(F.lit(default))
                       .alias("suggested_site"))


# Text model ---------------------------------------------------------------------------------

TEXT_FEATURES = 1 << 18


def subtype_training_pairs(curated: DataFrame) -> DataFrame:
    """Distinct (text, label) pairs with their row counts, from rows the rules labelled."""
    return curated.filter(F.col("sub_type").isNotNull() & F.col("other").isNotNull()) \
        .groupBy("other", "sub_type").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _features(num_features: int = TEXT_FEATURES):
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
    words = RegexTokenizer(inputCol="other", outputCol="_words", pattern="[^a-z]+", minTokenLength=2)
    grams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="features", numFeatures=num_features)
    return [words, grams, joined, tf]


def train_subtype_model(pairs: DataFrame):
    """A multinomial naive Bayes model of sub_type given the lower-cased text (one pass over the pairs)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IndexToString, StringIndexer
    indexer = StringIndexer(inputCol="sub_type", outputCol="label").fit(pairs)
    nb = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", smoothing=0.5,
                    modelType="multinomial")
    back = IndexToString(inputCol="prediction", outputCol="predicted_sub_type", labels=indexer.labels)
    return Pipeline(stages=[indexer, *_features(), nb, back]).fit(pairs)


def predict_subtypes(model, curated: DataFrame) -> DataFrame:
    """Predicted sub_type for each distinct text the rules left unlabelled, with its row count."""
    unlabelled = curated.filter(F.col("sub_type").isNull() & F.col("other").isNotNull()) \
        .groupBy("other").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")) \
        .withColumn("sub_type", F.lit(None).cast("string")).withColumn("weight", F.lit(1.0))
    scored = model.transform(unlabelled)
    from pyspark.ml.functions import vector_to_array
    return scored.select("other", "n_rows", "predicted_sub_type",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def held_out_accuracy(pairs: DataFrame, test_share: int = 20) -> tuple[float, float]:
    """(model accuracy, majority-label accuracy) on a held-out share of texts, weighted by rows.

    Texts are split by a hash of the text, so the split is stable and a text
    never sits on both sides.
    """
    bucket = F.abs(F.xxhash64("other")) % 100
    train, test = pairs.filter(bucket >= test_share), pairs.filter(bucket < test_share)
    model = train_subtype_model(train)
    scored = model.transform(test).select("sub_type", "predicted_sub_type", "weight")
    acc = scored.agg((F.sum(F.when(F.col("sub_type") == F.col("predicted_sub_type"), F.col("weight"))
                            .otherwise(0.0)) / F.sum("weight")).alias("a")).first()["a"]
    top = train.groupBy("sub_type").agg(F.sum("weight").alias("w")).orderBy(F.desc("w"), "sub_type") \
        .first()["sub_type"]
    base = test.agg((F.sum(F.when(F.col("sub_type") == top, F.col("weight")).otherwise(0.0))
                     / F.sum("weight")).alias("a")).first()["a"]
    return float(acc or 0.0), float(base or 0.0)


# Jobs over a folder of input tables ---------------------------------------------------------

def patient_resolution(spark: SparkSession, root: str) -> DataFrame:
    return resolve_patients(curate_register(spark, root))


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_patients(curate_register(spark, root))


def age_quantiles_by_site(spark: SparkSession, root: str) -> DataFrame:
    return age_quartiles(curate_register(spark, root))


def site_fuzzy_recode(spark: SparkSession, root: str) -> DataFrame:
    """Nearest dictionary site for every distinct site key the dictionary misses."""
    keys = distinct_raw(spark, root, {layout: ("site",) for layout in treatments(spark, root)}) \
        .select(X.letters_key("raw").alias("key")).distinct() \
        .filter((F.col("key") != "") & ~F.col("key").isin(*R.SITES))
    return fuzzy_recode(keys)


def subtype_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Subtype predictions for texts the ordered rules leave unlabelled, from a model of labelled texts."""
    curated = curate_register(spark, root)
    model = train_subtype_model(subtype_training_pairs(curated))
    return predict_subtypes(model, curated)
