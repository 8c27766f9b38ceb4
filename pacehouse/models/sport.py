"""Sport classification from activity measurements, since the activities table does not store the sport."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.filesystem import OwnedDirectory
from pacehouse.models.evaluation import in_training_period, report_metrics
from pacehouse.operators.dedup import greatest_per_key
from pacehouse.operators.flatten import flatten, sport_label
from pacehouse.scratch import materialize
from pacehouse.sources.warehouse import Warehouse

FEATURES = (
    "distance",
    "time",
    "average_speed",
    "maximum_speed",
    "average_cadence",
    "elevation_gain",
    "elevation_high - elevation_low",
    "try_divide(elevation_gain, distance)",
    "try_divide(average_speed, average_cadence)",
)

# Approximate size of the random training sample. This also bounds the model size, since labels are free text.
MAX_EXAMPLES = 5_000_000

# Sentinel for missing values. It is below all plausible values, so the tree can split on missingness.
_MISSING_VALUE = -1
# Caps extreme readings and their ratios so that features stay finite.
_MAX_FEATURE_VALUE = 1_000_000_000


def sport_type_classifier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train and save a decision tree on labeled training-period source records, and classify every stored id.

    ``sport_classifier_metrics`` stores the accuracy on held-out ids and the model path.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = flatten(warehouse.read("raw_activities"), sport_label().alias("sport"))
    activities = warehouse.read("activities")
    labeled_df = records.where(
        F.col("sport").isNotNull() & in_training_period("start_datetime")
    )
    model = train_sport_model(labeled_df, max_examples)
    if model is None:
        return activities.selectExpr("id", "string(NULL) AS predicted_sport").distinct()

    model_path = f"{OwnedDirectory(spark, warehouse.path('models'), 'sport_classifier').path}/pipeline"
    model.save(model_path)
    predictions = warehouse.table("predicted_sports").replace(
        predict_sports(model, activities)
    )
    metrics = _compute_accuracy(predictions, records).withColumn(
        "model_path", F.lit(model_path)
    )
    report_metrics(warehouse, "sport_classifier", metrics)
    return predictions


def train_sport_model(
    labeled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PipelineModel | None:
    """Train on about ``max_examples`` rows, with one class per sampled ``sport``. Return None for an empty sample."""
    sample_df = materialize(
        labeled_df.sample(
            fraction=min(1.0, max_examples / max(labeled_df.count(), 1)), seed=1
        )
    )
    sports = [
        row.sport
        for row in sample_df.groupBy("sport")
        .count()
        .orderBy(F.desc("count"), "sport")
        .collect()
    ]
    if not sports:
        return None
    train_df = StringIndexerModel.from_labels(sports, "sport", "label").transform(
        sample_df
    )
    classifier = DecisionTreeClassifier(
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        seed=1,
        rawPredictionCol="",
        probabilityCol="",
    )
    tree = classifier.fit(_with_features(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_sport", labels=sports
    )
    return PipelineModel([tree, label_converter])


def load_sport_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model saved by ``sport_type_classifier``."""
    return PipelineModel.load(
        warehouse.read("sport_classifier_metrics").first().model_path
    )


def predict_sports(model: PipelineModel, activities: DataFrame) -> DataFrame:
    """Return one ``predicted_sport`` per id, using the row with the most non-null features."""
    non_null_count = " + ".join(f"int({feature} IS NOT NULL)" for feature in FEATURES)
    predictions = model.transform(_with_features(activities)).selectExpr(
        "id", f"{non_null_count} AS known", "predicted_sport"
    )
    return greatest_per_key(predictions, ["id"], ["known"]).drop("known")


def _with_features(activities: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"double(least(greatest({feature}, {_MISSING_VALUE}), {_MAX_FEATURE_VALUE}))"
        for feature in FEATURES
    )
    return activities.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def _compute_accuracy(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute accuracy on ids that have exactly one distinct label and no records in the training period."""
    labels_df = records.groupBy("id").agg(
        F.min("sport").alias("sport"),
        F.expr("min(sport) = max(sport) AS unambiguous"),
        F.count_if(in_training_period("start_datetime")).alias("early_records"),
    )
    test_df = predictions.join(
        labels_df.where("unambiguous AND early_records = 0"), "id"
    )
    return test_df.selectExpr(
        "count(*) AS test_ids", "avg(double(predicted_sport = sport)) AS accuracy"
    )
