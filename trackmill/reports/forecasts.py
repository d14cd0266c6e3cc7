"""Spark ML models that predict story points from issue text and estimate sprint spillover risk."""

from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.entities.changes import CHANGE_ORDER
from trackmill.functions.times import days_between, moment, utc_date
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    preceding_max,
    with_window_measures,
    running_sum,
)
from trackmill.session import run_concurrently
from trackmill.storage.scratch import checkpoint

# Issue columns available to each model. Outcome columns are excluded to prevent target leakage.
POINTS_FEATURES = ("summary", "type_id", "priority_id", "labels", "components")
SPILLOVER_FEATURES = ("type_id", "priority_id", "story_points")

# L2 penalties, expressed as the number of examples at which a coefficient is shrunk by half. They are
# absolute, so regularization weakens as the training set grows.
_POINTS_L2_PENALTY = 3.0
_SPILLOVER_L2_PENALTIES = (5.0, 20.0, 80.0)

# Fraction of training examples, oldest first, used to fit each candidate penalty; the rest is the validation set.
_TRAIN_SPLIT_RATIO = 0.75

# Tokens from an issue's summary and categorical fields, each prefixed with its source.
_TOKENS_SQL = """array_distinct(array_compact(concat(
    transform(words, word -> concat('word:', word)),
    transform(coalesce(labels, array()), label -> concat('label:', label)),
    transform(coalesce(components, array()), part -> concat('component:', get_json_object(part, '$.id'))),
    array(concat('type:', type_id), concat('priority:', priority_id), concat('team:', team_key)))))"""


def suggest_points(
    issues: DataFrame, train_before: datetime, hash_buckets: int = 2**18
) -> DataFrame:
    """Train on estimated issues created before ``train_before`` and predict story points for the rest.

    Estimates scale multiplicatively, so this fits a ridge regression on log points, which also targets the
    median. All tokens are used, and regularization limits overfitting to rare ones. Predictions are clamped
    to the range of the training estimates, and are null if the training set is empty.
    """
    tokenizer = RegexTokenizer(
        inputCol="summary", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
    )
    examples = checkpoint(
        tokenizer.transform(issues).selectExpr(
            "issue_id",
            "IF(story_points > 0, story_points, NULL) AS actual_points",
            f"coalesce(story_points > 0 AND created_at < {moment(train_before)}, false) AS is_training",
            f"{_TOKENS_SQL} AS tokens",
        )
    )
    train_df = examples.where(
        "is_training AND actual_points < double('inf')"
    ).selectExpr("*", "ln(actual_points) AS label")
    scoring_df = examples.where("NOT is_training")
    train_count, min_points, max_points, mean_log_points = train_df.selectExpr(
        "count(*)", "min(actual_points)", "max(actual_points)", "avg(label)"
    ).first()

    prediction = F.lit(mean_log_points)
    if min_points != max_points:
        encoder = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=hash_buckets
        )
        regression = LinearRegression(
            regParam=_POINTS_L2_PENALTY / train_count, standardization=False, tol=1e-3
        )
        scoring_df = regression.fit(encoder.transform(train_df)).transform(
            encoder.transform(scoring_df)
        )
        prediction = F.col("prediction")
    points = F.least(
        F.greatest(F.exp(prediction), F.lit(min_points)), F.lit(max_points)
    )
    return scoring_df.select(
        "issue_id", "actual_points", points.alias("predicted_points")
    )


def sprint_entries(flagged_intervals: DataFrame) -> DataFrame:
    """Return one row per sprint and committed or added issue, with ``entered_at`` and a ``spilled`` flag."""
    in_scope_sql = "committed OR added_during_sprint"
    entries = summarize(
        flagged_intervals,
        ["issue_id", "sprint_id"],
        f"min(greatest(start_at, added_at)) FILTER (WHERE {in_scope_sql}) AS entered_at",
        "NOT bool_or(completed_in_sprint) AS spilled",
    )
    return entries.where("entered_at IS NOT NULL")


def with_history_features(
    entries: DataFrame, intervals: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add point-in-time features as of sprint entry: the issue's sprint count, change count and latest status."""
    timeline = union_all(
        [
            entries.selectExpr("*", "entered_at AS at", "true AS is_entry"),
            intervals.selectExpr("issue_id", "added_at AS at", "true AS is_addition"),
            changes.selectExpr(
                "issue_id",
                "changed_at AS at",
                "true AS is_change",
                f"IF(field_name = 'status', struct({', '.join(CHANGE_ORDER)}, to_id), NULL) AS status",
            ),
        ]
    )
    # Nulls sort first, so an entry's window covers all events up to and including its own timestamp.
    ordered = with_window_measures(
        timeline,
        ["issue_id"],
        ["at", "is_entry"],
        sprints_so_far=running_sum("int(is_addition IS NOT NULL)"),
        changes_so_far=running_sum("int(is_change IS NOT NULL)"),
        last_status=preceding_max("status"),
    )
    return ordered.where("is_entry").selectExpr(
        *entries.columns,
        "sprints_so_far",
        "changes_so_far",
        "last_status.to_id AS status_at_entry",
    )


def _with_risk(train_df: DataFrame, scoring_df: DataFrame, penalty: float) -> DataFrame:
    train_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(spilled)"
    ).first()
    if not 0 < positive_count < train_count:
        return scoring_df.withColumn(
            "risk", F.lit((positive_count + 1) / (train_count + 2))
        )
    model = LogisticRegression(
        regParam=penalty / train_count, standardization=False, tol=1e-3
    ).fit(train_df)
    # Score with column expressions: the fitted model references its session, so it cannot be sent to executors.
    terms = F.zip_with(
        vector_to_array("features"),
        F.lit(model.coefficients.toArray()),
        lambda x, weight: x * weight,
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return scoring_df.withColumn("risk", 1 / (1 + F.exp(-margin)))


def _select_best_penalty(train_df: DataFrame) -> float:
    """Return the L2 penalty with the lowest squared error on a chronological validation split."""
    [cutoff] = train_df.selectExpr(
        f"percentile_disc({_TRAIN_SPLIT_RATIO}) WITHIN GROUP (ORDER BY closed_day)"
    ).first()
    fit_df = train_df.where(F.col("closed_day") <= cutoff)
    validation_df = train_df.where(F.col("closed_day") > cutoff)

    def compute_squared_error(penalty: float) -> float:
        return (
            _with_risk(fit_df, validation_df, penalty)
            .selectExpr("sum(pow(risk - label, 2))")
            .first()[0]
            or 0
        )

    errors = run_concurrently(
        train_df.sparkSession,
        {
            penalty: partial(compute_squared_error, penalty)
            for penalty in _SPILLOVER_L2_PENALTIES
        },
    )
    return min(errors, key=errors.get)


def spillover_risk(
    entries: DataFrame,
    issues: DataFrame,
    sprint_windows: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Train on sprints closed before ``train_before`` and predict spillover ``risk`` for entries of later sprints.

    ``entries`` is the output of ``with_history_features``. If the training set has only one class, the risk
    falls back to the Laplace-smoothed spillover rate.
    """
    planned_days = days_between("start_at", "end_at")
    numeric_features = {
        "size": "ln(1 + greatest(nullif(story_points, double('inf')), 0))",
        "unestimated": "story_points IS NULL",
        "came_late": "entered_at > start_at",
        "time_gone": f"least(greatest(try_divide({days_between('start_at', 'entered_at')}, {planned_days}), 0), 1)",
        "age": f"ln(1 + greatest({days_between('created_at', 'entered_at')}, 0))",
        "carried_over": "ln(greatest(sprints_so_far, 1))",
        "churn": "ln(1 + changes_so_far)",
    }
    categorical_cols = ["type_id", "priority_id", "team_key", "status_at_entry"]
    sprints = sprint_windows.select("sprint_id", "start_at", "end_at", "closed_at")
    examples = checkpoint(
        join_skewed(
            join_skewed(entries, issues, ["issue_id"]), sprints, ["sprint_id"]
        ).selectExpr(
            "issue_id",
            "sprint_id",
            "spilled",
            "double(spilled) AS label",
            f"closed_at < {moment(train_before)} AS is_training",
            f"unix_date({utc_date('closed_at')}) AS closed_day",
            *(f"concat_ws(':', 'is', {name}) AS {name}" for name in categorical_cols),
            *(f"double({expr}) AS {name}" for name, expr in numeric_features.items()),
        )
    )
    train_df = examples.where("is_training")
    penalty = _SPILLOVER_L2_PENALTIES[0]
    if not train_df.isEmpty():
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in categorical_cols]
            for suffix in ("index", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*numeric_features, *one_hot_cols], outputCol="features"
            ),
        ]
        examples = checkpoint(Pipeline(stages=stages).fit(train_df).transform(examples))
        train_df = examples.where("is_training")
        penalty = _select_best_penalty(train_df)
    scored = _with_risk(train_df, examples.where("NOT is_training"), penalty)
    return scored.select("issue_id", "sprint_id", "spilled", "risk")
